"""Deciding which predictions are safe enough to act on without a person.

A prediction's margin is how far its class leads the next one. On documents with
known labels each class gets the smallest margin from which on its predictions
are right often enough; a prediction is automatic if it reaches its class's margin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.operators import scoring as S
from tallybayes.operators.model import NaiveBayesModel
from tallybayes.operators.ranking import running_totals

LEAST_RIGHT_PERCENT = 95


def with_margins(docs: DataFrame, model: NaiveBayesModel, keys: list[str], text_col: str = "text") -> DataFrame:
    """keys + (predicted, margin); the margin has six decimals and is NULL if there is only one class to choose."""
    scores = S.document_scores(docs, model, keys, text_col)
    best = F.sort_array(F.transform("scores", lambda x: x["score"]), asc=False)
    leads = scores.select(*keys, (F.get(best, F.lit(0)) - F.get(best, F.lit(1))).alias("lead"), "scores")
    predicted, _ = S._best(F.col("scores"))
    return leads.select(*keys, predicted.alias("predicted"), F.round("lead", 6).alias("margin"))


def class_thresholds(judged: DataFrame, least_right_percent: int = LEAST_RIGHT_PERCENT) -> DataFrame:
    """(predicted, threshold) from rows with label, predicted and margin.

    The threshold is the smallest margin such that, of the class's predictions
    with at least that margin, the given percentage is right. Classes without
    one have no row.
    """
    right = F.count_if(F.col("predicted") == F.col("label")).alias("right")
    by_margin = judged.where("margin IS NOT NULL").groupBy("predicted", "margin").agg(F.count(F.lit(1)).alias("n"), right)
    from_here_on = running_totals(by_margin, "predicted", [F.desc("margin")], ["n", "right"])
    enough = from_here_on.where(F.col("right") * 100 >= F.col("n") * least_right_percent)
    return enough.groupBy("predicted").agg(F.min("margin").alias("threshold"))


def route(predictions: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The predictions with their class's ``threshold`` and whether they are ``automatic``."""
    reached = F.coalesce(F.col("margin") >= F.col("threshold"), F.lit(False))
    return predictions.join(thresholds, "predicted", "left").select(*predictions.columns, "threshold", reached.alias("automatic"))
