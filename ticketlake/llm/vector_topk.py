"""Exact top-k search by inner product, with whole blocks of vectors pruned.

Vectors are packed into blocks with the largest and smallest value of each dimension.  These bound
the score that any vector of a block can reach for a query.  A task holds a group of queries and a
slice of the blocks.  It visits the blocks from the highest bound down, scores a block with one
matrix product, and skips it for the queries whose k-th best score is above its bound.  The best of
all slices are then ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A task scores this many queries against this many vectors, which bounds its memory.  All vectors
#: are sent once for each group of queries, so larger tables want larger groups.
QUERIES_PER_GROUP = 512
VECTORS_PER_BLOCK = 4_096
BLOCKS_PER_SLICE = 64

BLOCKS = "dims int, number string, ids binary, vectors binary"


def scaled(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component x; null for vectors with null or non-finite components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of neighbouring vectors with equally many dimensions, in the smallest number type."""
    import numpy as np

    for batch in batches:
        sizes = batch.column("vector").value_lengths().to_numpy()
        for dims in np.unique(sizes).tolist():
            part = batch.filter(pa.array(sizes == dims))
            for k in range(0, len(part), VECTORS_PER_BLOCK):
                block = part.slice(k, VECTORS_PER_BLOCK)
                values = block.column("vector").flatten().to_numpy()
                number = next(n for n in ("int16", "int64") if n == "int64" or np.abs(values).max(initial=0) < 2**15)
                ids = block.column("id").to_numpy()
                columns = ([dims], [number], [ids.tobytes()], [values.astype(number).tobytes()])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.string(), pa.binary(), pa.binary()))],
                    ["dims", "number", "ids", "vectors"],
                )


def bounds(queries, low, high):
    """The highest score each query can reach in a block."""
    import numpy as np

    return np.maximum(queries * low, queries * high).sum(axis=1)


def _product(queries, vectors):
    """Exact integer inner products; floating point is faster, where it holds them exactly."""
    import numpy as np

    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = "float64" if most < 2**53 else "int64"
    return (queries.astype(kind) @ vectors.astype(kind).T).astype("int64")


class Search:
    """The best k candidates so far for the queries of one group."""

    def __init__(self, ids, queries, k: int):
        import numpy as np

        self.ids, self.queries, self.k = ids, queries, k
        self.best = [(np.empty(0, "int64"), np.empty(0, "int64")) for _ in ids]
        self.least = np.full(len(ids), np.iinfo("int64").min)

    def visit(self, bound, ids, vectors) -> None:
        """Score a block for the queries whose `bound` allows a better or equal candidate."""
        import numpy as np

        open_ = np.flatnonzero(bound >= self.least)
        for q, row in zip(open_.tolist(), _product(self.queries[open_], vectors)):
            near = (row >= self.least[q]) & (ids != self.ids[q])
            scores = np.concatenate([self.best[q][0], row[near]])
            found = np.concatenate([self.best[q][1], ids[near]])
            if len(scores) > self.k:
                close = scores >= np.partition(scores, -self.k)[-self.k]
                scores, found = scores[close], found[close]
            order = np.lexsort((found, -scores))[: self.k]
            self.best[q] = scores[order], found[order]
            if len(order) == self.k:
                self.least[q] = scores[order[-1]]

    def result(self) -> pa.Table:
        import numpy as np

        scores, found = (np.concatenate([b[i] for b in self.best]) for i in (0, 1))
        asked = np.repeat(self.ids, [len(s) for s, _ in self.best])
        return pa.table({"query_id": asked, "vec_id": found, "score": scores})


def _each(n: int) -> Column:
    """One row for each number from 0 to n - 1."""
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k best of `vectors` for each of `queries`, as query_id, rank (from 1), vec_id and score.

    Both tables have id (long) and vector (array<long>).  Equal scores rank by id.  A vector with the
    query's own id is no candidate, nor are vectors with another number of dimensions.  Null ids and
    null vectors take no part; a query without candidates gives no rows."""
    filled = "id IS NOT NULL AND vector IS NOT NULL"
    asked = queries.where(filled).select("id", "vector")
    groups = max(1, -(-asked.count() // QUERIES_PER_GROUP))
    slices = max(1, -(-vectors.count() // (VECTORS_PER_BLOCK * BLOCKS_PER_SLICE)))

    def search(asked: pa.Table, blocks: pa.Table) -> pa.Table:
        import numpy as np

        out = [pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})]
        lengths = asked.column("vector").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        for dims in np.unique(lengths).tolist():
            part = asked.filter(pa.array(lengths == dims)).combine_chunks()
            ids = part.column("id").to_numpy()
            wanted = part.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), dims)
            found = Search(ids, wanted, k)
            same = []
            for block in blocks.to_pylist():
                if block["dims"] == dims:
                    ids = np.frombuffer(block["ids"], "int64")
                    values = np.frombuffer(block["vectors"], block["number"]).reshape(len(ids), dims)
                    low, high = values.min(axis=0).astype("int64"), values.max(axis=0).astype("int64")
                    same.append((bounds(wanted, low, high), ids, values))
            for bound, ids, values in sorted(same, key=lambda b: -b[0].max(initial=0)):
                found.visit(bound, ids, values)
            out.append(found.result())
        return pa.concat_tables(out)

    grouped = asked.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn("slice", _each(slices))
    blocks = vectors.where(filled).select("id", "vector").mapInArrow(_pack, BLOCKS)
    sliced = blocks.withColumn("slice", F.pmod(F.xxhash64("ids"), F.lit(slices)).cast("int")).withColumn("group", _each(groups))
    best = grouped.groupBy("group", "slice").cogroup(sliced.groupBy("group", "slice")).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
