"""Uniform shuffle of a table into shards of exact sizes.

How many rows each input partition sends to each shard is drawn first, from the distribution that a
uniform permutation of all rows would give (multivariate hypergeometric).  Each partition then deals
its rows out in random order by its line of that matrix, and each shard permutes what it receives.

No process holds the matrix.  The partitions form a binary tree, and the counts of a half are drawn
with a seed that belongs to the half.  A task that needs one line walks down from the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.running import running_total
from ticketlake.sinks.versioned import scratch_path

#: Rows that are permuted together in one task, on average.
ROWS_PER_BIN = 2_000


def draw_counts(rng, quotas, n: int):
    """How many of `n` rows, drawn without replacement, fall to each of `quotas`.

    Every row is drawn with probability n/total, and the few rows too many or too few are then put
    right by a uniform choice, which leaves a uniform sample of exactly n rows.  Unlike numpy's
    hypergeometric draw this has no limit on the total."""
    import numpy as np

    total = int(quotas.sum())
    if total == 0:
        return quotas.copy()
    drawn = rng.binomial(quotas, n / total)
    excess = int(drawn.sum()) - n
    pool = drawn if excess > 0 else quotas - drawn
    moved = rng.choice(int(pool.sum()), size=abs(excess), replace=False, shuffle=False)
    per_shard = np.bincount(np.searchsorted(np.cumsum(pool), moved, side="right"), minlength=len(quotas))
    return drawn - per_shard if excess > 0 else drawn + per_shard


def matrix_line(ends, part: int, shards: int, seed: int):
    """The number of rows that partition `part` sends to each shard.

    `ends` has the running total of rows up to the end of each partition, starting with 0."""
    import numpy as np

    total = int(ends[-1])
    quotas = total // shards + (np.arange(shards) < total % shards)
    low, high = 0, len(ends) - 1
    while high - low > 1:
        middle = (low + high) // 2
        left = draw_counts(np.random.default_rng([seed, low, high]), quotas, int(ends[middle] - ends[low]))
        low, high, quotas = (low, middle, left) if part < middle else (middle, high, quotas - left)
    return quotas


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """`rows` with two more columns: shard (0 to shards-1) and slot, the gapless place in the shard.

    Shard sizes differ by one row at most, and every assignment of rows to slots is equally likely.
    The rows are written to the shared folder first, so that later passes and repeated tasks see the
    same partitions.  Null values, repeated rows and an empty table are shuffled like any others;
    columns named shard or slot are replaced."""
    import numpy as np

    spark = rows.sparkSession
    path = scratch_path(spark, "unshuffled")
    row_number = F.monotonically_increasing_id()
    rows.select(
        F.struct(*(rows[c] for c in rows.columns if c.lower() not in ("shard", "slot"))).alias("row"),
        F.shiftright(row_number, 33).alias("part"), row_number.bitwiseAND(2**33 - 1).alias("place"),
    ).write.parquet(path)
    stored = spark.read.parquet(path)

    # One number for each input partition.
    sizes = dict(stored.groupBy("part").count().collect())
    parts = sorted(sizes)
    ends = np.cumsum([0, *(sizes[p] for p in parts)])
    shared = spark.sparkContext.broadcast((parts, ends))

    def deal(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        parts, ends = shared.value

        @lru_cache(maxsize=2)
        def order(part: int):
            k = parts.index(part)
            line = matrix_line(ends, k, shards, seed)
            return np.random.default_rng([seed, k]).permutation(np.repeat(np.arange(shards, dtype="int32"), line))

        for part, place in batches:
            part, place = part.to_numpy(), place.to_numpy()
            shard = np.zeros(len(part), dtype="int32")
            for p in np.unique(part).tolist():
                shard[part == p] = order(p)[place[part == p]]
            yield pa.array(shard)

    bins = max(1, round(int(ends[-1]) / shards / ROWS_PER_BIN))
    dealt = (
        stored.withColumn("shard", F.arrow_udf(deal, "int")("part", "place"))
        .withColumn("luck", F.xxhash64(F.lit(seed), "part", "place"))
        .withColumn("bin", F.floor((F.col("luck") / 2.0**64 + 0.5) * bins))
        .withColumn("one", F.lit(1).cast("long"))
    )
    placed = running_total(dealt, "shard", "bin", ["luck", "part", "place"], "one", "slot")
    return placed.select("row.*", "shard", "slot")
