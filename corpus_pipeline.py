"""Prepares a corpus for training: drops toxic documents and copies, mixes the sources, encodes.

`documents` (doc_id, text, lang, source, n_chars) and `labels` (doc_id, toxic) are read from one
folder.  Each stage reads what the stage before has written to the shared folder that the session
names in spark.checkpoint.dir.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm import byte_bpe, exact_dedup, queries, simhash, source_mix, toxicity
from ticketlake.sinks.versioned import scratch_path
from ticketlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier rejects go."""
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.fit(toxicity.sample_labelled(docs, labels, queries.TRAINING_ROWS))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are equal but for white space, one stays."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose SimHash fingerprints are linked, one stays."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=3).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeat or go, so that the sources have their target shares of all words."""
    return source_mix.mix_documents(docs, weights=(5, 2, 1), share=1.5, cap=2.0)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    ranks = byte_bpe.load_ranks(spark, queries.rank_file())
    coded = docs.select("doc_id", "lang", "source", "text", byte_bpe.round_trip(F.col("text"), ranks).alias("coded"))
    return coded.select(
        "doc_id", "lang", "source", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.col("coded.ids").alias("token_ids"),
        (F.col("coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


ROW_GROUP_BYTES = 16 * 1024 * 1024


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus made of the documents in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        # Small row groups: a task holds one of them in memory while it writes.
        stage(spark, docs, sf_dir).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
        docs = spark.read.parquet(path)
    return docs
