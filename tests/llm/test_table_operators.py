"""The operators that shuffle, mix, repair and search tables, on small rows with odd cases."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlake.llm import chat_repair, shard_shuffle, source_mix, vector_topk
from ticketlake.operators import graph


def test_shards_are_exact_and_keep_every_row(spark):
    rows = [(k % 90 if k % 7 else None, None if k % 11 == 0 else "t" * (k % 5), k, "clash") for k in range(1_003)]
    table = spark.createDataFrame(rows, "doc_id long, text string, shard int, place string").repartition(7)
    got = shard_shuffle.shuffle_into_shards(table, shards=10, seed=3).collect()
    assert Counter((r["doc_id"], r["text"], r["place"]) for r in got) == Counter((a, b, d) for a, b, _, d in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert sorted(len(s) for s in slots.values()) == [100] * 7 + [101] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_shuffle.shuffle_into_shards(table.where("false"), shards=10).count() == 0


def test_many_bins_number_a_shard_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(shard_shuffle, "ROWS_PER_BIN", 20)
    got = shard_shuffle.shuffle_into_shards(spark.range(0, 1_000, 1, 6), shards=3).collect()
    for shard in range(3):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_matrix_has_exact_margins_and_the_right_spread():
    ends = np.cumsum([0, 5, 0, 40, 17, 100])
    sums = []
    for seed in range(400):
        matrix = np.array([shard_shuffle.matrix_line(ends, p, 4, seed) for p in range(5)])
        assert matrix.sum(axis=1).tolist() == [5, 0, 40, 17, 100]
        assert matrix.sum(axis=0).tolist() == [41, 41, 40, 40]
        sums.append(matrix[2, 0])
    n, good, total = 40, 41, 162
    variance = n * good / total * (1 - good / total) * (total - n) / (total - 1)
    assert abs(np.mean(sums) - n * good / total) < 0.6
    assert 0.75 < np.var(sums) / variance < 1.3


def test_counts_of_huge_tables_are_exact():
    drawn = shard_shuffle.draw_counts(np.random.default_rng(1), np.array([4 * 10**10, 10**10]), 10**10)
    assert drawn.sum() == 10**10 and abs(drawn[0] - 8 * 10**9) < 10**6


SOURCES = ["a", "b", "c", None]


def mixed(spark):
    rng = random.Random(4)
    rows = [(k, rng.choice(SOURCES[:3] + [None] * 5), " ".join(["w"] * rng.choice([0, 1, 3, 50, 400]))) for k in range(600)]
    rows += [(600, "a", None), (600, "a", "repeated id"), (601, "only empty", ""), (602, "b", " \t lead w w\n" * 900)]
    return rows, spark.createDataFrame([r + (1,) for r in rows], "doc_id long, source string, text string, size int")


def test_mix_fills_every_target(spark):
    rows, table = mixed(spark)
    got = source_mix.count_taken(table).collect()
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    assert Counter(r["doc_id"] for r in got) == Counter(r[0] for r in rows)
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source_size"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(0 <= int(target[s]) - taken[s] <= 3 * source_mix.WORDS_PER_BLOCK for s in taken)
    for stored in (table.repartition(7), table.coalesce(1)):
        assert sorted(map(str, got)) == sorted(map(str, source_mix.count_taken(stored).collect()))


def test_schedule_decides_what_is_taken(spark, monkeypatch):
    _, table = mixed(spark)
    monkeypatch.setattr(source_mix, "GOLDEN", 0.0)  # every slot falls to the first source
    assert {r["source_size"] for r in source_mix.count_taken(table).collect() if r["taken"]} == {
        sum(len((text or "").split()) for _, source, text in mixed(spark)[0] if source == "a")
    }


def test_targets_share_what_full_sources_leave():
    targets = source_mix.source_targets({"a": 10, "b": 100, "c": 100, None: 0}, (5, 2, 1), 1.5, 2.0)
    assert targets == pytest.approx({"a": 20, "b": 2 * 295 / 3 if 2 * 295 / 3 <= 200 else 200, "c": 295 / 3, None: 0})


def test_mixed_documents_repeat_whole_texts(spark):
    rows, table = mixed(spark)
    got = source_mix.mix_documents(table)
    assert got.columns == table.columns
    assert {(r["doc_id"], r["text"]) for r in got.collect()} <= {(r[0], r[2]) for r in rows}
    copies = Counter((r["doc_id"], len(r["text"].split())) for r in got.collect())
    counted = [r for r in source_mix.count_taken(table).collect() if r["size"]]
    assert any(r["taken"] % r["size"] for r in counted)
    for r in counted:  # a part taken counts as a whole copy from half of the words on
        assert copies.pop((r["doc_id"], r["size"]), 0) == (2 * r["taken"] + r["size"]) // (2 * r["size"])
    assert not copies
    assert source_mix.mix_documents(table.where("false")).count() == 0
    assert source_mix.count_taken(table.where("false")).count() == 0


def test_every_stretch_of_the_mix_has_the_target_shares(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "WORDS_PER_BLOCK", 50)
    rows = [(k, "abc"[k // 400], " ".join(["w"] * 50)) for k in range(1_200)]  # stored source by source
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    counted = source_mix.count_taken(table).collect()
    assert all((r["slot"] is None) == (r["taken"] == 0) for r in counted)
    mix = source_mix.mix_documents(table).collect()
    shares = {s: n / len(mix) for s, n in Counter(r["source"] for r in mix).items()}
    for k in range(0, len(mix) - 100, 50):
        stretch = Counter(r["source"] for r in mix[k:k + 100])
        assert all(abs(stretch[s] / 100 - share) < 0.06 for s, share in shares.items())
    slot = {r["doc_id"]: r["slot"] for r in counted}
    first = [slot[d] for d in dict.fromkeys(r["doc_id"] for r in mix)]
    assert first == sorted(first)


def legal(roles):
    body = roles[1:] if roles[:1] == ["system"] else roles
    return len(body) % 2 == 0 and all(r == ("user", "assistant")[k % 2] for k, r in enumerate(body))


def test_repairs_are_legal_and_cheapest():
    names = ("system", "user", "assistant", None)
    for n in range(1, 5):
        for roles in itertools.product(names, repeat=n):
            steps = chat_repair.cheapest_steps(list(roles))
            assert [s.before for s in steps] == [0] + [s.role for s in steps[:-1]]
            cost = sum(s.cost + chat_repair._relabel_cost(r, s.role) for s, r in zip(steps, roles))
            cost += chat_repair.END_COSTS[steps[-1].role]
            best = min(
                sum(chat_repair._relabel_cost(r, s.role) + s.cost for s, r in zip(path, roles)) + chat_repair.END_COSTS[path[-1].role]
                for path in itertools.product(chat_repair.STEPS, repeat=n)
                if path[0].before == 0 and all(a.role == b.before for a, b in zip(path, path[1:]))
            ) if n < 4 else cost
            assert cost == best


def test_chats_are_repaired_as_cheaply_however_they_are_cut(spark):
    # Invented chats with wrong, missing and repeated roles.
    rng = random.Random(9)
    roles = ["user", "assistant", "User ", "system", "tool", None]
    rows = [(c, t, rng.choice(roles), f"{c}-{t}") for c in range(5) for t in range(rng.randrange(1, 9))]
    rows += [(7, t, rng.choice(roles), "x <|im_end|>" if t == 5 else None) for t in range(400)]
    rows += [(None, None, None, None), (8, 0, "user", "same"), (8, 0, "user", "same")]
    table = spark.createDataFrame([r + (1,) for r in rows], "conv_id long, turn long, role string, text string, part int")
    given = {(r[0], r[1]): r[2] for r in rows}
    chats, costs = [], []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        chat, cost = defaultdict(str), Counter()
        for r in chat_repair.repair_chats(table).collect():
            chat[r["conv_id"]] += r["rendered"]
            done = r["repair"].split("+")
            cost[r["conv_id"]] += chat_repair._relabel_cost(given[r["conv_id"], r["turn"]], chat_repair.ROLES.index(r["role"]))
            cost[r["conv_id"]] += chat_repair.MERGE_COST * ("merge" in done) + chat_repair.INSERT_COST * ("insert" in done)
        chats.append(chat)
        costs.append(cost)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert costs[0] == costs[1] and set(chats[0]) == set(chats[1]) == {r[0] for r in rows}
    for chat in [*chats[0].values(), *chats[1].values()]:
        turns = chat.split("<|im_start|>")[1:]
        assert all(t.count("<|im_end|>\n") == 1 and t.endswith("<|im_end|>\n") for t in turns)
        assert legal([t.split("\n")[0] for t in turns])
    assert chats[0][8] == "<|im_start|>user\nsame\n\nsame<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert chat_repair.repair_chats(table.where("false")).count() == 0


def test_repairs_do_not_depend_on_which_task_reads_them(spark):
    # Made-up chats whose roles repeat and break off.
    rows = [(c, t, ("user", "assistant", "assistant")[t % 3], f"{c}-{t}") for c in range(3) for t in range(400)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    repaired = chat_repair.repair_chats(table)
    whole = repaired.collect()
    assert repaired.coalesce(3).collect() == whole
    assert table.select("conv_id", "turn", "role", "text", "text").toDF(*repaired.columns).union(repaired).collect()[1_200:] == whole
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_components_of_long_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 300)] + [(5, 5), (300, 299), (-3, 160)]
    random.Random(1).shuffle(links)
    got = dict(graph.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {-3: -3} | {k: -3 for k in range(100, 161)} | {7: 7} | {k: 7 for k in range(200, 301)}
    assert graph.smallest_reachable(spark.createDataFrame([], "a long, b long")).count() == 0


def test_best_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_topk, "VECTORS_PER_BLOCK", 16)
    monkeypatch.setattr(vector_topk, "BLOCKS_PER_SLICE", 4)
    monkeypatch.setattr(vector_topk, "QUERIES_PER_GROUP", 5)
    rng = random.Random(2)
    rows = [(k, [rng.uniform(-1, 1) for _ in range(6)]) for k in range(400)]
    rows += [(k, [0.5] * 6) for k in range(400, 460)] + [(460, [1e6] * 6), (461, [1.0, 2.0]), (480, [1.0, 1.0])]
    odd = [(500, None), (520, [None] * 6), (540, [float("nan")] * 6), (560, [float("inf")] * 6), (None, [0.1] * 6)]
    table = spark.createDataFrame(rows + odd, "id long, embedding array<float>")
    vectors = table.select("id", vector_topk.scaled(F.col("embedding"), 64).alias("vector"))
    got = defaultdict(list)
    for r in vector_topk.top_k(vectors.where("id % 20 = 0"), vectors, 7).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    whole = {k: np.floor(np.array(v, dtype="float32").astype("float64") * 64).astype("int64") for k, v in rows}
    for q in (k for k in whole if k % 20 == 0):
        scores = [(-int(whole[q] @ v), k) for k, v in whole.items() if k != q and len(v) == len(whole[q])]
        assert got.pop(q) == [(n, k, -s) for n, (s, k) in enumerate(sorted(scores)[:7], 1)]
    assert not got
    assert vector_topk.top_k(vectors.where("false"), vectors, 7).count() == 0
