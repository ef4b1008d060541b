"""The whole pipeline and every stored-table query on a small folder and on one with odd rows."""

import os

import pytest

import corpus_pipeline
from ticketlake.llm import queries


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_the_ids_decode(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r[0] for r in first.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.dtypes == first.dtypes
        kept = [r[0] for r in docs.select("doc_id").collect()]
        assert set(kept) <= ids and len(kept) > len(ids) / 2
        ids = set(kept)
    encoded = corpus_pipeline.run(spark, folder)
    rows = encoded.collect()
    assert rows and all(r["decodes"] for r in rows) and {r["doc_id"] for r in rows} <= ids


@pytest.mark.parametrize("query, table", [
    (queries.url_verdicts, "pages"), (queries.document_copies, "documents"), (queries.shuffled_shards, "documents"),
    (queries.toxicity_scores, "documents"), (queries.token_digests, "documents"), (queries.near_copies, "documents"),
    (queries.source_mixture, "documents"), (queries.document_secrets, "documents"),
    (queries.repaired_chats, "conversations"),
])
def test_queries_return_every_row_of_odd_tables(spark, query, table):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    key = {"pages": "page_id", "conversations": "conv_id"}.get(table, "doc_id")
    stored = spark.read.parquet(f"{folder}/{table}.parquet")
    got = query(spark, folder)
    assert sorted(map(str, got.select(key).collect())) == sorted(map(str, stored.select(key).collect()))
