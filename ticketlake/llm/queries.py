"""The operators of this package applied to whole stored tables.

Each function takes a session and the folder that holds the tables as `<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm import (
    byte_bpe, centroid_clusters, chat_repair, conversation_repair, exact_dedup, private_terms, secret_scan, shard_shuffle, simhash, source_mix, toxicity, url_filter,
    vector_topk,
)
from ticketlake.sinks.versioned import scratch_path
from ticketlake.sources.tables import read_table

#: Verdicts for single sites, by host and path prefix.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Labelled documents that the toxicity classifier learns from, at most.
TRAINING_ROWS = 8_000


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to block, by site rules and the words in their URLs."""
    url = F.col("url")
    pages = read_table(spark, folder, "pages").select(
        "page_id", url_filter.host(url).alias("host"), url_filter.path(url).alias("path"),
        url_filter.count_terms(url).alias("terms"),
    )
    rule = url_filter.longest_rule(F.col("host"), F.col("path"), list(SITE_RULES))
    by_rule = F.create_map(*(F.lit(x) for pair in SITE_RULES.items() for x in pair))[F.col("rule")]
    by_terms = F.when(url_filter.rejected(F.col("terms")), "block").otherwise("allow")
    return pages.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_terms).alias("verdict"),
        F.col("terms.strict").alias("strict_terms"), F.col("terms.soft").alias("soft_terms"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are equal but for white space, and which of them stays."""
    copies = exact_dedup.label_copies(read_table(spark, folder, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in random order in 40 shards of equal row counts."""
    shuffled = shard_shuffle.shuffle_into_shards(read_table(spark, folder, "documents"), shards=40)
    text = F.coalesce("text", F.lit(""))
    return shuffled.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a classifier that never saw a fifth of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = toxicity.fit(toxicity.sample_labelled(docs, labels, TRAINING_ROWS))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    ranks = byte_bpe.load_ranks(spark, rank_file())
    docs = read_table(spark, folder, "documents")
    coded = docs.select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("coded"))
    return coded.select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in three bits at most."""
    groups = simhash.near_groups(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return source_mix.count_taken(read_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, cap=2.0)


def repaired_chats(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations with legal roles, rendered turn by turn."""
    return chat_repair.repair_chats(read_table(spark, folder, "conversations"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold credentials and other random strings."""
    ranks = byte_bpe.load_ranks(spark, rank_file())
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", secret_scan.find_secrets(F.col("text"), ranks).alias("spans"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = listed(F.filter("spans", lambda s: s["kind"] != "random"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(base, 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all others."""
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), vector_topk.scaled(F.col("embedding"), 64).alias("vector")
    )
    return vector_topk.top_k(vectors.where("id % 20 = 0"), vectors, k=20)


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults of all chats, the cheapest edits that mend them, and a digest of the repaired chats."""
    chats, repaired = conversation_repair.repair_conversations(turns)
    gaps = turns.groupBy(F.col("conv_id").alias("id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    digests = conversation_repair.chat_digests(repaired).withColumnRenamed("conv_id", "chat")
    return (
        chats.join(gaps, F.col("conv_id").eqNullSafe(F.col("id")))
        .join(digests, F.col("conv_id").eqNullSafe(F.col("chat")), "left")
        .select(
            "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings of 64 dimensions in 16 clusters, with how far each lies from its centroid."""
    vectors = read_table(spark, folder, "embeddings").where(F.size("embedding") == 64).select(
        F.col("vec_id").alias("id"), vector_topk.scaled(F.col("embedding"), 64).alias("vector")
    )
    assigned, centroids = centroid_clusters.cluster_vectors(vectors, clusters=16, rounds=3)
    path = scratch_path(spark, "clustered")
    assigned.write.parquet(path)
    stored = spark.read.parquet(path)
    digests = spark.createDataFrame([(k, ",".join(map(str, c))) for k, c in enumerate(centroids)], "cluster int, line string")
    inertia = stored.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia")).first()[0]
    clusters = inertia.join(digests, "cluster").withColumn("centroid_sha256", F.sha2("line", 256)).drop("line")
    return stored.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"),
        "centroid_sha256",
    )


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data, or words that give it away."""
    found = private_terms.sanitise(read_table(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = listed(F.filter("spans", lambda s: s["kind"] != "term"))
    return found.select(
        "doc_id", *map(count, private_terms.PATTERNS), F.sha2(base, 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
