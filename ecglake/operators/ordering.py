"""Distributed ordinals: row numbers within groups without a one-task sort.

A window ordered over a whole table (or partitioned by a handful of classes)
sorts everything in one task per group. Here the rows are range-partitioned on
(group, order) keys and sorted inside each partition; each partition numbers
its rows locally, and a per-(partition, group) count table, bounded by the
partition count plus the group count, is turned into offsets and broadcast.
The ranged rows are written to the shared folder first: Spark draws range bounds
anew for each exchange, and rows and offsets must agree on them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecglake.session import cut_lineage


def _partition_count(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def ordinal_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    name: str = "ordinal",
) -> DataFrame:
    """df with `name` = 1, 2, ... within each group, following order_cols (ties must be broken)."""
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = df.repartitionByRange(_partition_count(df), *keys).sortWithinPartitions(*keys)
    tagged = cut_lineage(
        ranged.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id()))
    stats = tagged.groupBy("_part", *group_cols).agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_part", *[F.col(c).alias(f"_g_{c}") for c in group_cols], "_first",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
    )
    conds = [tagged["_part"] == offsets["_part"]] + [tagged[c].eqNullSafe(offsets[f"_g_{c}"]) for c in group_cols]
    joined = tagged.join(F.broadcast(offsets), reduce(lambda a, b: a & b, conds))
    return joined.select(
        *[tagged[c] for c in df.columns],
        (offsets["_offset"] + tagged["_mono"] - offsets["_first"] + 1).alias(name),
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sum_cols: Sequence[str],
    name: str = "ordinal",
) -> DataFrame:
    """df with a 1-based ordinal and cumulative sums (`cum_<col>`) within each group.

    Same range-partition-and-offset scheme as `ordinal_within`: partition-local
    running sums plus broadcast offsets from a table bounded by partitions x groups.
    """
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = df.repartitionByRange(_partition_count(df), *keys).sortWithinPartitions(*keys)
    tagged = cut_lineage(
        ranged.withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id()))
    local_w = Window.partitionBy("_part", *group_cols).orderBy("_mono").rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.select(
        "*", *[F.sum(c).over(local_w).alias(f"_local_{c}") for c in sum_cols],
        F.row_number().over(Window.partitionBy("_part", *group_cols).orderBy("_mono")).alias("_local_n"),
    )
    stats = tagged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(f"_tot_{c}") for c in sum_cols]
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_part", *[F.col(c).alias(f"_g_{c}") for c in group_cols],
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    conds = [local["_part"] == offsets["_part"]] + [local[c].eqNullSafe(offsets[f"_g_{c}"]) for c in group_cols]
    joined = local.join(F.broadcast(offsets), reduce(lambda a, b: a & b, conds))
    return joined.select(
        *[local[c] for c in df.columns],
        (offsets["_off_n"] + local["_local_n"]).alias(name),
        *[(offsets[f"_off_{c}"] + local[f"_local_{c}"]).alias(f"cum_{c}") for c in sum_cols],
    )
