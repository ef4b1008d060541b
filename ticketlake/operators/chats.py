"""Reports on the chats between staff and the tracker's help assistant."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chat_turn_repairs(turns: DataFrame) -> DataFrame:
    """Per chat: turns to merge, to give a new role and to put in, so that user and assistant alternate.

    System turns count only at the start.  Turns of any other role are taken for the side that is next, so
    in a stretch of them the roles alternate from the last known one on.  `turns` has conv_id, turn and role."""
    chat = Window.partitionBy("conv_id").orderBy("turn")
    so_far = chat.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = F.lower(F.regexp_replace("role", r"(?U)^\s+|\s+$", ""))
    rows = turns.select("conv_id", "turn", "role").distinct()
    rows = rows.select("conv_id", "turn", F.coalesce(said, F.lit("")).alias("said"))
    rows = rows.withColumn("opening", F.max((F.col("said") != "system").cast("int")).over(so_far) == 0)
    known = F.when(F.col("said").isin("user", "assistant") | F.col("opening"), F.col("said"))
    rows = rows.withColumn("known", known).withColumn("place", F.row_number().over(chat))
    rows = rows.withColumn("last", F.last(F.when(F.col("known").isNotNull(), F.struct("known", "place")), True).over(so_far))
    steps = F.col("place") - F.coalesce("last.place", F.lit(0))
    user = (steps % 2 == 1) != F.coalesce(F.col("last.known") == "user", F.lit(False))
    rows = rows.withColumn("role", F.coalesce("known", F.when(user, "user").otherwise("assistant")))
    rows = rows.withColumn("before", F.lag("role").over(chat))
    opens = (F.col("role") == "assistant") & (F.col("before").isNull() | (F.col("before") == "system"))
    return rows.groupBy("conv_id").agg(
        F.count("*").alias("turns"), F.count_if(F.col("role") == F.col("before")).alias("merges"),
        F.count_if(F.col("known").isNull()).alias("new_roles"), F.count_if(opens).alias("empty_turns"),
    )
