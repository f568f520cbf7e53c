"""How the words of each class changed between two models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.functions.metrics import ratio
from tallybayes.operators.ranking import rank_within


def word_drift(saved: DataFrame, new: DataFrame) -> DataFrame:
    """(label, word, saved_count, new_count, saved_share, new_share, change, rank) for every word of either model.

    Both models are given as (label, word, word_count). A share is a word's part
    of its class's occurrences, and ranks follow the size of the change, compared
    as exact fractions, then the word. Where a model has no words for a class, that
    model's share, the change and the rank are NULL.
    """
    either = saved.select("label", "word", F.col("word_count").alias("saved_count")).join(
        new.select("label", "word", F.col("word_count").alias("new_count")), ["label", "word"], "full"
    )
    counts = either.select("label", "word", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("saved_count", "new_count")))
    totals = counts.groupBy("label").agg(F.sum("saved_count").alias("_saved"), F.sum("new_count").alias("_new"))
    saved_share, new_share = ratio(F.col("saved_count"), F.col("_saved")), ratio(F.col("new_count"), F.col("_new"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    # The class's totals are a common denominator, so the numerators compare like the changes.
    size = F.abs(exact("new_count") * exact("_saved") - exact("saved_count") * exact("_new"))
    shares = counts.join(totals, "label").select(
        *counts.columns, saved_share.alias("saved_share"), new_share.alias("new_share"), (new_share - saved_share).alias("change"), size.alias("_size")
    )
    ranked = rank_within(shares, "label", [F.desc("_size"), F.asc("word")])
    return ranked.withColumn("rank", F.when(F.col("change").isNotNull(), F.col("rank"))).drop("_size")
