"""Expressions for evaluation ratios that never yield NaN or raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL for a zero denominator or NULL operand."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))


def f1(precision: Column, recall: Column) -> Column:
    """Harmonic mean 2PR/(P+R); NULL when undefined."""
    return ratio(F.lit(2.0) * precision * recall, precision + recall)


def strict_mean(metric: Column) -> Column:
    """Mean over rows that is NULL as soon as any value is NULL (no skipping)."""
    return F.when(F.count(metric) == F.count(F.lit(1)), F.avg(metric))
