"""Clusters against a plain version that measures every distance."""

import hashlib
import os
import random

import pytest

from ticketlake.llm import queries
from ticketlake.llm.centroid_clusters import VantageTree, cluster_vectors


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def plain_clusters(vectors, clusters, rounds):
    def nearest(vector):
        return min((squared(vector, c), k) for k, c in enumerate(centroids))

    centroids = [v for _, v in sorted(vectors, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())][:clusters]
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, vector in vectors:
            members[nearest(vector)[1]].append(vector)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return {(i, nearest(v)[1], nearest(v)[0]) for i, v in vectors}, centroids


@pytest.mark.parametrize("spread", [2, 1_000])
def test_tree_finds_the_first_of_the_nearest(spread):
    import numpy as np

    draw = np.random.default_rng(spread)
    for count in (1, 2, 5, 40):
        centroids, vectors = draw.integers(-spread, spread, (count, 4)), draw.integers(-spread, spread, (300, 4))
        cluster, distance = VantageTree(centroids).nearest(vectors)
        wanted = [min((squared(v, c), k) for k, c in enumerate(centroids.tolist())) for v in vectors.tolist()]
        assert list(zip(distance.tolist(), cluster.tolist())) == wanted


def test_clusters_equal_the_plain_version(spark):
    draw = random.Random(3)
    rows = [(k, [draw.choice([-9, 0, 9]) + draw.randint(-2, 2) for _ in range(3)]) for k in range(500)]
    rows += [(500 + k, rows[7][1]) for k in range(200)]
    table = spark.createDataFrame([(*r, 0) for r in rows] + [(999, None, 0)], "id long, vector array<long>, cluster int")
    assigned, centroids = cluster_vectors(table, clusters=9, rounds=3)
    wanted, last = plain_clusters(rows, 9, 3)
    assert {tuple(r) for r in assigned.collect()} == wanted and centroids == last


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(None, [3, 4]), (None, [3, 4])], "id long, vector array<long>")
    assigned, centroids = cluster_vectors(one, clusters=5, rounds=2)
    assert [tuple(r) for r in assigned.collect()] == [(None, 0, 0)] * 2 and centroids == [[3, 4]] * 2
    assigned, centroids = cluster_vectors(one.limit(0), clusters=5, rounds=2)
    assert assigned.collect() == [] and centroids == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_columns_of_stored_embeddings(spark, name):
    import math

    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    usable = [
        (i, [math.floor(64 * x) for x in v]) for i, v in rows
        if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    wanted, centroids = plain_clusters(usable, 16, 3)
    inertia = {k: sum(d for _, c, d in wanted if c == k) for k in range(16)}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    got = {tuple(r) for r in queries.embedding_clusters(spark, folder).collect()}
    assert got == {(i, c, d, inertia[c], sum(inertia.values()), digests[c]) for i, c, d in wanted}
