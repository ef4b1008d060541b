"""Mixing of document sources to target weights.

The documents of each source are shuffled and laid end to end, and the stream is cut into blocks of
equally many words.  A low-discrepancy schedule says which source fills each slot of the mix: the
multiples of the golden ratio, taken modulo 1, are looked up in the cumulated shares of the sources.
Any stretch of the mix thus has close to the target shares.  The slots of a source are numbered and
joined with its blocks of the same number; blocks without a slot are left out.  A document stands where its
first word does.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.running import running_total
from ticketlake.sinks.versioned import scratch_path, work_dir

GOLDEN = (5**0.5 - 1) / 2
#: Small blocks keep a source near its target, which the schedule misses by a few slots at most.
WORDS_PER_BLOCK = 100
#: Documents or slots that one task numbers together, on average.
ROWS_PER_BIN = 2_000

WORD = "[^ \\t-\\r]+"


def count_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, cap: float) -> dict:
    """The words to take of each source.

    `share` times all words are divided by weight.  `weights` repeat over the sources in order of
    code points, null last.  No source gives more than `cap` times its size; what it can't give is
    divided among the others by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, targets, open_ = share * sum(sizes.values()), {}, set(order)
    while open_:
        unit = left / sum(weight[s] for s in order if s in open_)
        full = [s for s in order if s in open_ and weight[s] * unit > cap * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in open_}
        targets |= {s: float(cap * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= set(full)
    return targets


def _schedule(spark, blocks: list[int]) -> DataFrame:
    """(source_no, block, slot): the slots of each source, numbered from 0."""
    import numpy as np

    ends = np.cumsum(blocks) / max(1, sum(blocks))

    def source_of(slots: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for slot in slots:
            points = (slot.to_numpy() + 1) * GOLDEN % 1
            yield pa.array(np.minimum(np.searchsorted(ends, points, side="right"), len(ends) - 1).astype("int32"))

    slots = spark.range(sum(blocks)).select(
        F.col("id").alias("slot"), F.floor(F.col("id") / ROWS_PER_BIN).alias("bin"), F.lit(1).cast("long").alias("one"),
        F.arrow_udf(source_of, "int")("id").alias("source_no"),
    )
    return running_total(slots, "source_no", "bin", ["slot"], "one", "block").select("source_no", "block", "slot")


def plan_mix(
    rows: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, cap: float = 2.0, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Which words of which documents fill the mix.

    `rows` has row (a unique number), source, size (its words) and key, a hash of what the document is, by
    which documents are shuffled.  Rows of equal keys are taken for copies.  Returns the sources, as source,
    source_size and target, and the pieces of the mix, as slot, row, pass, first and last: words
    `first` up to `last` of the document, pass counting its repetitions from 0.  A source misses its target by
    as many blocks as the schedule lacks slots for it.  Documents without words give no pieces."""
    spark = rows.sparkSession
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in totals}
    targets = source_targets(sizes, weights, share, cap)
    names = list(targets)
    sources = spark.createDataFrame(
        [(k, s, sizes[s], targets[s], int(targets[s])) for k, s in enumerate(names)],
        "source_no int, source string, source_size long, target double, words long",
    )
    bins = max(1, round(sum(r["n"] for r in totals) / ROWS_PER_BIN))
    luck = F.xxhash64(F.lit(seed), "key")
    shuffled = (
        rows.where("size > 0").withColumnRenamed("source", "name")
        .join(sources, F.col("name").eqNullSafe(F.col("source")))
        .select("row", "size", "source_no", "source_size", "words", luck.alias("luck"))
        .withColumn("bin", F.floor((F.col("luck") / 2.0**64 + 0.5) * bins))
    )
    laid = running_total(shuffled, "source_no", "bin", ["luck", "row"], "size", "start")
    passes = F.sequence(F.lit(0), F.floor((F.col("words") - 1) / F.col("source_size")).cast("int"))
    repeated = (
        laid.where("words > 0").withColumn("pass", F.explode(passes))
        .withColumn("start", F.col("start") + F.col("pass") * F.col("source_size"))
        .withColumn("end", F.least(F.col("start") + F.col("size"), "words"))
        .where("start < end")
    )
    in_blocks = repeated.withColumn(
        "block", F.explode(F.expr(f"sequence(start div {WORDS_PER_BLOCK}, (end - 1) div {WORDS_PER_BLOCK})"))
    )
    blocks = [-(-int(targets[s]) // WORDS_PER_BLOCK) for s in names]
    block_start = F.col("block") * WORDS_PER_BLOCK
    pieces = (
        in_blocks.join(_schedule(spark, blocks), ["source_no", "block"])
        .select(
            "slot", "row", "pass",
            (F.greatest("start", block_start) - F.col("start")).alias("first"),
            (F.least("end", block_start + WORDS_PER_BLOCK) - F.col("start")).alias("last"),
        )
    )
    return sources.drop("source_no", "words"), pieces


def document_key() -> Column:
    """A hash that does not depend on where a document is stored."""
    return F.xxhash64("doc_id", "source", "text")


def count_taken(docs: DataFrame, **options) -> DataFrame:
    """Each row of `docs` (doc_id, source, text) as doc_id, size, source_size, target, taken and slot.

    taken counts the words that the mix takes of the document, repetitions included.  slot is where
    the document first stands in the mix, null if nothing of it is taken.  Null sources
    are a source of their own; null texts have no words.  `options` are those of `plan_mix`."""
    work_dir(docs.sparkSession)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", count_words(F.col("text")).alias("size"),
        document_key().alias("key"),
    ).checkpoint()
    sources, pieces = plan_mix(rows.drop("doc_id"), **options)
    taken = pieces.groupBy("row").agg(
        F.sum(F.col("last") - F.col("first")).alias("taken"), F.min("slot").alias("slot")
    )
    named = sources.withColumnRenamed("source", "name")
    return (
        rows.join(taken, "row", "left").join(named, F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "slot")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix in its order, with the columns of `docs`: a document that the mix takes
    twice comes twice.

    Documents stay whole.  The one at which a source reaches its target is kept if the source comes at
    least as near to the target with it as without it."""
    spark = docs.sparkSession
    path = scratch_path(spark, "unmixed")
    docs.select(
        F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"), "source",
        count_words(F.col("text")).alias("size"), document_key().alias("key"),
    ).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    _, pieces = plan_mix(stored.select("row", "source", "size", "key"), **options)
    taken = pieces.groupBy("row", "pass").agg(F.min("slot").alias("slot"), F.max("last").alias("last"))
    mixed = stored.join(taken, "row").where(2 * F.col("last") >= F.col("size"))
    return mixed.select("doc", "slot", "row", "pass").orderBy("slot", "row", "pass").select("doc.*")
