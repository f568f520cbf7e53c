"""One-vs-rest evaluation of (label, predicted) pairs.

Predictions are first reduced to counts per (label, predicted) pair, with
partial aggregation, so everything after that works on at most
classes x classes rows (per group), however many predictions there are. The
pair counts are checkpointed: the (expensive) predictions are computed once,
and the several branches of a report all read the small stored table.

Classes are the distinct non-NULL values of both columns; rows with a NULL
label are left out. Undefined ratios are NULL, never NaN, and a NULL in any
class makes the corresponding macro average NULL. Every function also works
per group (for example per scoring run) with ``groups``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.functions.metrics import f1, ratio, strict_mean
from tallybayes.session import cut_lineage

COUNTS = ("tp", "fn", "fp", "tn")


def pair_counts(
    predictions: DataFrame,
    label_col: str = "label",
    predicted_col: str = "predicted",
    groups: Sequence[str] = (),
) -> DataFrame:
    """(groups..., label, predicted, n) over rows with a non-NULL label."""
    return (
        predictions.where(F.col(label_col).isNotNull())
        .groupBy(
            *groups,
            F.col(label_col).cast("string").alias("label"),
            F.col(predicted_col).cast("string").alias("predicted"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


def confusion_from_pairs(pairs: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """(groups..., label, tp, fn, fp, tn) per class from pair counts."""
    g = list(groups)
    by_label = pairs.groupBy(*g, "label").agg(
        F.sum("n").alias("n_label"),
        F.sum(F.when(F.col("label") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp"),
    )
    by_pred = (
        pairs.where(F.col("predicted").isNotNull())
        .groupBy(*g, F.col("predicted").alias("label"))
        .agg(F.sum("n").alias("n_pred"))
    )
    classes = by_label.join(by_pred, [*g, "label"], "full_outer")
    if g:
        classes = classes.join(pairs.groupBy(*g).agg(F.sum("n").alias("n_total")), g)
    else:
        classes = classes.withColumn("n_total", pairs.agg(F.sum("n")).scalar())
    tp = F.coalesce(F.col("tp"), F.lit(0))
    fn = F.coalesce(F.col("n_label"), F.lit(0)) - tp
    fp = F.coalesce(F.col("n_pred"), F.lit(0)) - tp
    return classes.select(
        *g,
        "label",
        tp.cast("bigint").alias("tp"),
        fn.cast("bigint").alias("fn"),
        fp.cast("bigint").alias("fp"),
        (F.col("n_total") - tp - fn - fp).cast("bigint").alias("tn"),
    )


def confusion_counts(
    predictions: DataFrame,
    label_col: str = "label",
    predicted_col: str = "predicted",
    groups: Sequence[str] = (),
) -> DataFrame:
    """(groups..., label, tp, fn, fp, tn) for every class over the predictions."""
    pairs = cut_lineage(pair_counts(predictions, label_col, predicted_col, groups))
    return confusion_from_pairs(pairs, groups)


def _with_metrics(counts: DataFrame, keep: Sequence[str]) -> DataFrame:
    p = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return counts.select(*keep, p.alias("precision"), r.alias("recall")).select(
        *keep, "precision", "recall", f1(F.col("precision"), F.col("recall")).alias("f1")
    )


def class_metrics(confusion: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """(groups..., label, precision, recall, f1) per class."""
    return _with_metrics(confusion, [*groups, "label", *COUNTS]).drop(*COUNTS)


def micro_metrics(confusion: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """One row (per group): the four counts summed over classes and their precision, recall and F1."""
    sums = confusion.groupBy(*groups).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS]
    )
    return _with_metrics(sums, [*groups, *COUNTS])


def macro_metrics(confusion: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """One row (per group): the unweighted mean of each per-class metric, NULL if any class's is NULL."""
    return class_metrics(confusion, groups).groupBy(*groups).agg(
        strict_mean(F.col("precision")).alias("precision"),
        strict_mean(F.col("recall")).alias("recall"),
        strict_mean(F.col("f1")).alias("f1"),
    )


def report_from_confusion(confusion: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Per-class ('class'), 'micro' and 'macro' rows in one table (per group)."""
    g = list(groups)
    no_label = F.lit(None).cast("string").alias("label")
    per_class = _with_metrics(confusion, [*g, "label", *COUNTS]).select(
        *g, F.lit("class").alias("scope"), "label", *COUNTS, "precision", "recall", "f1"
    )
    micro = micro_metrics(confusion, g).select(
        *g, F.lit("micro").alias("scope"), no_label, *COUNTS, "precision", "recall", "f1"
    )
    none = F.lit(None).cast("bigint")
    macro = macro_metrics(confusion, g).select(
        *g, F.lit("macro").alias("scope"), no_label, *[none.alias(c) for c in COUNTS], "precision", "recall", "f1"
    )
    return per_class.unionByName(micro).unionByName(macro)


def evaluation_report(predictions: DataFrame, label_col: str = "label", predicted_col: str = "predicted") -> DataFrame:
    """The full report over (label, predicted) rows."""
    return report_from_confusion(confusion_counts(predictions, label_col, predicted_col))


def fold_report(predictions: DataFrame, fold_col: str = "fold") -> DataFrame:
    """The report of each fold, and that of all folds together with a NULL fold, from one pass over the predictions."""
    pairs = cut_lineage(pair_counts(predictions, groups=[fold_col]))
    each = report_from_confusion(confusion_from_pairs(pairs, [fold_col]), [fold_col])
    together = pairs.groupBy("label", "predicted").agg(F.sum("n").alias("n"))
    return each.unionByName(report_from_confusion(confusion_from_pairs(together)), allowMissingColumns=True)


def grouped_evaluation_report(
    predictions: DataFrame, group_col: str, label_col: str = "label", predicted_col: str = "predicted"
) -> DataFrame:
    """The report computed separately for each value of ``group_col`` (e.g. a scoring run).

    Classes are those of each group; the work after the first aggregation is
    groups x classes x classes rows.
    """
    conf = confusion_counts(predictions, label_col, predicted_col, [group_col])
    return report_from_confusion(conf, [group_col])
