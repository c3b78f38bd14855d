"""Places of rows in a total order, worked out without bringing all rows of a group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from admitflow.llm.common import stage


def with_places(rows: DataFrame, order: list[Column], group: str | None = None, out_col: str = "place") -> DataFrame:
    """Add every row's place, from 0 on, among the rows with the same ``group`` (never null), and their number ``n``.

    The rows are put in ``order`` over range partitions and written once. A table with one row per partition
    and group then turns places within partitions into places overall. Rows that are equal in ``order`` come
    as they are read, so many equal rows are spread over partitions too.
    """
    order = [*([F.col(group)] if group else []), *order, F.col("_read")]
    # Numbering the rows where they are read needs one fixed set of files, so that a repeated task agrees.
    rows = rows.withColumn("_read", F.monotonically_increasing_id())
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_read")
    ordered = stage(ordered.withColumn("_at", F.monotonically_increasing_id()), "ordered-rows")
    # The id's upper bits are the partition, the lower ones the row in it.
    ordered = ordered.withColumn("_part", F.shiftright("_at", 33))
    keys = ["_part", *([group] if group else [])]
    before = W.partitionBy(*keys[1:]).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    sizes = ordered.groupBy(*keys).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    starts = sizes.select(
        *keys, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(W.partitionBy(*keys[1:])).alias("n"),
    )
    return ordered.join(starts, keys).withColumn(out_col, F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")
