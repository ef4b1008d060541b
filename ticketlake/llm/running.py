"""Running totals over large groups, split into bins so that no task holds a whole group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: str, bin: str, order: list[str], value: str, name: str) -> DataFrame:
    """`rows` with column `name`: the sum of `value` over the earlier rows of the same `group`.

    Rows are ordered by `bin`, then by `order`, inside a group; neither column may be null.  Sums per
    bin are carried forward, and only rows of one bin meet in a task.  `rows` is read twice and must
    give the same rows both times."""
    earlier = Window.orderBy("bin_").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(F.col(group).alias("group_"), F.col(bin).alias("bin_")).agg(F.sum(value).alias("sum_"))
    carried = sums.select(
        "group_", "bin_", F.coalesce(F.sum("sum_").over(earlier.partitionBy("group_")), F.lit(0)).alias("carried_")
    )
    in_bin = Window.partitionBy(group, bin).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(carried, (F.col(group) == F.col("group_")) & (F.col(bin) == F.col("bin_")))
        .withColumn(name, F.col("carried_") + F.coalesce(F.sum(value).over(in_bin), F.lit(0)))
        .drop("group_", "bin_", "carried_")
    )
