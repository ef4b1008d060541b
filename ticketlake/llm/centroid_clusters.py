"""Clustering of integer vectors around centroids, exact to the last unit.

Every round puts the centroids into a vantage-point tree and sends it to the executors.  Each inner node
of the tree splits its centroids by their distance from one point, and the triangle inequality then bounds
how near a vector can be to either half.  A vector searches the tree from its lowest bound up, and stops
where the bound exceeds the nearest centroid found.  Bounds are floating-point numbers, so they only
exclude what is farther by more than rounding can explain; distances that decide are integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.sinks.versioned import scratch_path

CENTROIDS_PER_LEAF = 3
#: Vectors that search together; their bounds take one number for each node of the tree.
VECTORS_PER_STEP = 8_192
#: Relative error allowed to a bound.
ROUNDING = 1e-9


@dataclass
class Node:
    """Centroids of a leaf, or a vantage point with halves and the range of their distances from it."""

    centroids: list[int]
    vantage: int | None = None
    halves: list[tuple[int, float, float]] = field(default_factory=list)


def squared_distances(vectors, point):
    import numpy as np

    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


class VantageTree:
    """The nearest of some centroids for each of many vectors.

    Vectors and centroids are int64 arrays of numbers below 2**27, whose squared distances fit."""

    def __init__(self, centroids):
        self.centroids = centroids
        self.nodes: list[Node] = []
        self._add(list(range(len(centroids))))

    def _add(self, members: list[int]) -> int:
        import numpy as np

        number, node = len(self.nodes), Node(members)
        self.nodes.append(node)
        if len(members) > CENTROIDS_PER_LEAF:
            node.vantage, *others = members
            node.centroids = [node.vantage]
            far = np.sqrt(squared_distances(self.centroids[others], self.centroids[node.vantage]))
            order = np.argsort(far, kind="stable")
            for half in np.array_split(order, 2):
                inner = self._add([others[k] for k in half])
                node.halves.append((inner, float(far[half].min()), float(far[half].max())))
        return number

    def nearest(self, vectors):
        """Number and squared distance of the nearest centroid; of equally near ones the first."""
        import numpy as np

        best = np.full(len(vectors), np.iinfo("int64").max)
        cluster = np.full(len(vectors), len(self.centroids))
        bounds = np.full((len(vectors), len(self.nodes)), np.inf)
        bounds[:, 0] = 0
        open_ = np.arange(len(vectors))
        while len(open_):
            node = bounds[open_].argmin(axis=1)
            least = bounds[open_, node]
            # A centroid as near as the best one may have a smaller number, so equal bounds stay open.
            still = least * (1 - ROUNDING) <= np.sqrt(best[open_].astype("float64"))
            open_, node, least = open_[still], node[still], least[still]
            bounds[open_, node] = np.inf
            for number in np.unique(node).tolist():
                here = node == number
                self._visit(self.nodes[number], open_[here], least[here], vectors, best, cluster, bounds)
            open_ = open_[np.isfinite(bounds[open_]).any(axis=1)]
        return cluster, best

    def _visit(self, node: Node, rows, least, vectors, best, cluster, bounds) -> None:
        import numpy as np

        for number in node.centroids:
            distance = squared_distances(vectors[rows], self.centroids[number])
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (number < cluster[rows]))
            best[rows[nearer]], cluster[rows[nearer]] = distance[nearer], number
        if node.halves:
            away = np.sqrt(distance.astype("float64"))
            for inner, low, high in node.halves:
                bounds[rows, inner] = np.maximum(least, np.maximum(away - high, low - away))


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Ids and vectors, as arrays, in steps that bound the memory of a search."""
    for batch in batches:
        for k in range(0, len(batch), VECTORS_PER_STEP):
            step = batch.slice(k, VECTORS_PER_STEP)
            yield step.column("id"), step.column("vector").flatten().to_numpy().reshape(len(step), -1)


def first_centroids(vectors: DataFrame, count: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes, at most `count`; vectors without an id come last."""
    luck = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [r["vector"] for r in vectors.orderBy(luck.asc_nulls_last(), "vector").limit(count).collect()]


def next_centroids(vectors: DataFrame, centroids):
    """`centroids` moved to the mean of their vectors, rounded down; those without vectors stay."""
    import numpy as np

    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(tree.value.centroids)
        sizes = np.zeros(len(sums), dtype="int64")
        for _, values in _batches(batches):
            cluster, _ = tree.value.nearest(values)
            np.add.at(sums, cluster, values)
            sizes += np.bincount(cluster, minlength=len(sizes))
        filled = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(filled), pa.array(sizes[filled]), pa.array(sums[filled].tolist(), pa.list_(pa.int64()))],
            ["cluster", "size", "sums"],
        )

    # One row for each task and cluster; they are added up by component.
    partial = vectors.mapInArrow(add_up, "cluster long, size long, sums array<long>")
    total = partial.select("cluster", "size", F.posexplode("sums").alias("place", "sum")).groupBy("cluster", "place").agg(
        F.sum("size").alias("size"), F.sum("sum").alias("sum")
    )
    moved = centroids.copy()
    for r in total.collect():
        moved[r["cluster"], r["place"]] = r["sum"] // r["size"]
    tree.destroy()
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """Each of `vectors` (id, vector) as id, cluster and squared distance, and the centroids.

    Vectors are arrays of equally many long integers below 2**27; null ones take no part, and further
    columns are ignored.  Repeated rows count each.  The centroids start as vectors chosen by a hash of `seed`
    and id, of which there may be fewer than `clusters`.  Of equally near centroids the first
    counts.  An empty table has no clusters."""
    import numpy as np

    spark = vectors.sparkSession
    path = scratch_path(spark, "vectors")
    vectors.where("vector IS NOT NULL").select("id", "vector").write.parquet(path)
    stored = spark.read.parquet(path)
    chosen = first_centroids(stored, clusters, seed)
    if not chosen:
        return stored.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    centroids = np.array(chosen, dtype="int64")
    for _ in range(rounds):
        centroids = next_centroids(stored, centroids)
    tree = spark.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _batches(batches):
            cluster, distance = tree.value.nearest(values)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster.astype("int32")), pa.array(distance)], ["id", "cluster", "distance"]
            )

    id_type = stored.schema["id"].dataType.simpleString()
    return stored.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), centroids.tolist()
