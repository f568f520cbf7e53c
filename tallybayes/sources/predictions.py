"""Stored predictions: ``key`` = '<label>@<doc id>', ``value`` = '<predicted>@<score>'.

Records from several scoring runs are parsed into typed columns; malformed
values (no '@', empty, unreadable score) are flagged rather than failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.functions.keys import after_first_at, after_first_at_or_empty, before_first_at

# Score text accepted as a number: a decimal with optional exponent, or NaN
# or [+-]Infinity (any case), surrounding spaces allowed. Forms such as a
# trailing type suffix or hexadecimal are unreadable.
DECIMAL_PATTERN = r"(?i)^\s*[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*$"


def parse_prediction_records(records: DataFrame) -> DataFrame:
    """(run_id, label, doc_id, predicted, score, written_at, malformed), one row per distinct record.

    score reads the text after the value's first '@' as a double ('NaN' and
    '[-]Infinity' included); missing or unreadable text gives NULL.
    """
    distinct = records.select("run_id", "key", "value", "written_at").distinct()
    predicted = F.when(F.col("value") != "", before_first_at("value"))
    text = after_first_at("value")
    score = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return distinct.select(
        "run_id",
        before_first_at("key").alias("label"),
        after_first_at_or_empty("key").alias("doc_id"),
        predicted.alias("predicted"),
        score.alias("score"),
        "written_at",
    ).withColumn("malformed", F.col("predicted").isNull() | F.col("score").isNull())


def latest_predictions(parsed: DataFrame) -> DataFrame:
    """One row per (label, doc_id): the latest written row, ties going to the greater run.

    A grouped max_by, which combines partially; no window sorts whole keys.
    """
    winner = F.max_by(
        F.struct("predicted", "score", "run_id", "written_at"), F.struct("written_at", "run_id")
    )
    return (
        parsed.groupBy("label", "doc_id")
        .agg(winner.alias("w"))
        .select("label", "doc_id", "w.predicted", "w.score", "w.run_id", "w.written_at")
    )
