"""Exact ranks and running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybayes.session import cut_lineage

_PLACE_BITS = 33  # of a monotonically increasing id, the rest is the partition


def rank_within(rows: DataFrame, group: str, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """The rows with their place 1, 2, 3 ... in their group by ``order``, which must not leave ties.

    All groups are sorted together over ranges, so a group that holds most of
    the rows spreads over many tasks. A row's rank is its place in its range, plus
    the group's rows in earlier ranges; only their numbers are added up.
    """
    by = [F.col(group), *order]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_id", F.monotonically_increasing_id())
    part, place = F.shiftright("_id", _PLACE_BITS), F.col("_id").bitwiseAND((1 << _PLACE_BITS) - 1)
    placed = cut_lineage(placed.withColumn("_part", part).withColumn("_place", place).drop("_id"))
    sizes = placed.groupBy(group, "_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_start"))
    return placed.join(starts, [group, "_part"]).withColumn(out, F.col("_place") + F.col("_start")).select(*rows.columns, out)


def running_totals(rows: DataFrame, group: str, order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """The rows with each of ``values`` replaced by its sum up to and including the row, in its group by ``order``.

    As for :func:`rank_within`, a large group spreads over many tasks and ``order`` must not leave ties.
    """
    by = [F.col(group), *order]
    placed = cut_lineage(rows.repartitionByRange(*by).withColumn("_part", F.spark_partition_id()))
    inside = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(group, "_part").agg(*(F.sum(v).alias(v) for v in values))
    starts = sums.select(group, "_part", *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values))
    summed = placed.select("*", *(F.sum(v).over(inside).alias(f"_in_{v}") for v in values)).join(starts, [group, "_part"])
    total = {v: (F.col(f"_in_{v}") + F.col(f"_before_{v}")).alias(v) for v in values}
    return summed.select(*(total.get(c, c) for c in rows.columns))
