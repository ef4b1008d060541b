"""Near-duplicate detection by SimHash fingerprints of word shingles.

Two 64-bit fingerprints that differ in at most three bits are found by an equality join.  Cut into
two halves, one half differs in at most one bit, so the halves agree once that bit is deleted.  Each
fingerprint is indexed under every deletion of one bit from either half, and the pairs that meet
under a key are verified on all 64 bits.

Only different fingerprints are indexed: documents that share one are linked without any pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.workers import release_memory
from ticketlake.operators.graph import smallest_reachable
from ticketlake.sinks.versioned import scratch_path, work_dir

#: Two halves leave one bit for one of them only up to this distance.
MAX_BITS = 3
SEED = 42
#: Shingles whose bits are counted in one step; bounds the memory for very long texts.
SHINGLES_PER_STEP = 65_536


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as an unsigned number; see `fingerprint`."""
    import numpy as np
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, dtype="int64")
    for k in range(0, n, SHINGLES_PER_STEP):
        part = zip(starts[k:k + SHINGLES_PER_STEP], ends[k:k + SHINGLES_PER_STEP])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in part], dtype=">u8")
        ones += np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1).sum(axis=0, dtype="int64")
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of a text, as a signed long.

    Words are runs without ASCII white space, A-Z in lower case.  A bit is set if more than half of
    the shingles' XXH64 hashes have it set; repeats count.  A shorter text is one shingle.  Null
    texts and texts without words give 0."""

    def batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            prints = [text_fingerprint(t.as_py(), shingle_words) for t in batch]
            yield pa.array([p - (p >> 63 << 64) for p in prints], pa.int64())
            release_memory()

    return F.arrow_udf(batches, "long")(text)


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The pairs (a, b), a < b, of different values in `prints` (print) that differ in at most
    `max_bits` bits.  A pair may come more than once."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"two halves find distances of 0 to {MAX_BITS} bits, not {max_bits}")
    halves = (("high", "shiftrightunsigned(print, 32)"), ("low", "print & 4294967295"))
    keys = F.array(*(
        F.expr(f"{(32 * side + bit) << 32}L | ({half} & {~(1 << bit) & 0xFFFFFFFF}L)")
        for side, (_, half) in enumerate(halves) for bit in range(32)
    ))
    index = prints.select("print", F.explode(keys).alias("key"))
    a, b = index.withColumnRenamed("print", "a"), index.withColumnRenamed("print", "b")
    return a.join(b, "key").where(f"a < b AND bit_count(a ^ b) <= {max_bits}").select("a", "b")


def near_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Each row of `docs` (doc_id, text) as doc_id, print and component_id.

    component_id is the smallest doc_id that links of at most `max_bits` bits reach, directly or
    through others.  Texts without words share fingerprint 0 and are linked like any others.  Rows
    with a null doc_id are grouped too; a group of only such rows has a null component_id."""
    work_dir(docs.sparkSession)
    rows = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")).checkpoint()
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = smallest_reachable(near_pairs(prints, max_bits)).withColumnRenamed("node", "print")
    rooted = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(groups, "root").select("print", "component_id")
    return rows.join(labels, "print").select("doc_id", "print", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of `docs` without the near copies: of each group, one row with the smallest doc_id stays.

    Rows without a doc_id come after all others; doc_ids may repeat."""
    spark = docs.sparkSession
    path = scratch_path(spark, "numbered")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    stored = spark.read.parquet(path)
    groups = near_groups(stored.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words, max_bits)
    rank = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")
    kept = (
        stored.select("row", rank.alias("rank")).join(groups.withColumnRenamed("doc_id", "row"), "row")
        .groupBy("component_id").agg(F.min("rank")["row"].alias("row"))
    )
    return stored.join(kept, "row", "left_semi").select("doc.*")
