"""Exact de-duplication of texts that differ in white space only.

Copies are combined in three steps, so that no task ever gathers a large group: each task combines
its own rows, the results meet under a digest and a salt, and the winners of the salts meet once
more.  Every step groups by the whole normalised text beside its digest, so texts that merely share
a digest are never taken for copies.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.sinks.versioned import work_dir

WHITE_SPACE = "[ \\t-\\r]+"
#: One number orders by text length, then by id: an id takes less than ID_RANGE of it.
ID_RANGE, ID_LIMIT = Decimal(2**65), Decimal(2**63)


def normalised(text: Column) -> Column:
    """`text` without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def group_winners(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = 16) -> DataFrame:
    """One row for each different text of `docs` (doc_id, text): group, a number, digest, keep_id,
    group_size, and rival_text, the normalised text where another text has the same digest, else null.

    The text with the most characters stays; of those, the one with the smallest doc_id, null last.
    The result is checkpointed, as it is small beside the texts and used more than once."""
    work_dir(docs.sparkSession)
    wide = "decimal(38,0)"
    size = F.length(F.coalesce("text", F.lit("")))
    rank = size.cast(wide) * F.lit(ID_RANGE) + F.coalesce(
        F.lit(ID_LIMIT) - F.col("doc_id").cast("decimal(20,0)"), F.lit(0)
    )
    rows = docs.select(
        normalised(F.col("text")).alias("plain"), rank.cast(wide).alias("rank"), F.lit(1).cast("long").alias("n"),
        (F.spark_partition_id() % salts).alias("salt"),
    ).withColumn("digest", digest(F.col("plain")))
    combined = [F.max("rank").alias("rank"), F.sum("n").alias("n")]
    salted = rows.groupBy("digest", "salt", "plain").agg(*combined)
    whole = salted.repartition("digest").groupBy("digest", "plain").agg(*combined)
    same_digest = F.count("*").over(Window.partitionBy("digest"))
    left = F.col("rank") % F.lit(ID_RANGE)
    return whole.select(
        F.monotonically_increasing_id().alias("group"), "digest",
        F.when(left > 0, F.lit(ID_LIMIT) - left).cast("long").alias("keep_id"),
        F.col("n").alias("group_size"),
        F.when(same_digest > 1, F.col("plain")).alias("rival_text"),
    ).checkpoint()


def label_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = 16) -> DataFrame:
    """Each row of `docs` (doc_id, text) as doc_id, digest, keep_id, group_size and kept.

    Exactly one row of each group is kept, also if rows repeat a doc_id.  Null texts count as
    empty, and empty texts are equal.  Other columns are ignored; an empty table gives no rows."""
    winners = group_winners(docs, digest, salts)
    rows = docs.select("doc_id", digest(normalised(F.col("text"))).alias("digest"), "text")
    labelled = rows.drop("text").join(winners.where("rival_text IS NULL").drop("rival_text"), "digest")
    rivals = winners.where("rival_text IS NOT NULL")
    if not rivals.isEmpty():
        by_text = rows.withColumn("rival_text", normalised(F.col("text"))).drop("text")
        labelled = labelled.unionByName(by_text.join(rivals, ["digest", "rival_text"]).drop("rival_text"))
    # Rows that repeat doc_id and text are told apart by number, away from the hot digests.
    repeats = Window.partitionBy("group", "doc_id").orderBy("keep_id")
    return labelled.repartition("group", "doc_id").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(repeats) == 1)
    ).drop("group")


def drop_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = 16) -> DataFrame:
    """The rows of `docs` that `label_copies` marks as kept, with all their columns."""
    plain, lowest = normalised(F.col("row.text")), F.lit(-(2**63))
    winners = group_winners(docs, digest, salts).select(
        "group", "keep_id", "rival_text", F.col("digest").alias("group_digest"), F.coalesce("keep_id", lowest).alias("id"),
    )
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", lowest).alias("row_id"))
    rows = rows.withColumn("digest", digest(plain))
    missing = rows["row.doc_id"].isNull(), winners["keep_id"].isNull()
    same = ((missing[0] & missing[1]) | ~(missing[0] | missing[1])) & (
        winners["rival_text"].isNull() | (winners["rival_text"] == plain)
    )
    # Numbered by the columns of the join, so that the texts are not shuffled again.
    repeats = Window.partitionBy("digest", "row_id", "group").orderBy("group")
    return (
        rows.join(winners, (rows["digest"] == winners["group_digest"]) & (rows["row_id"] == winners["id"]) & same)
        .withColumn("nth", F.row_number().over(repeats))
        .where("nth = 1")
        .select("row.*")
    )
