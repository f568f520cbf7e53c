"""Judging a classifier on all labelled documents by cross-validation.

The words of all documents are counted once, per fold, class and word. The model
for a fold is then the counts of all folds less the fold's own, so training five
models costs little more than training one. Scoring is one pass as well: a
document's words join the counts that its own fold leaves out. That join is dealt
to as many tasks as the number of words asks for, so that more documents mean more
tasks and not larger ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.operators import scoring as S
from tallybayes.operators import tokens as TK
from tallybayes.operators.tokens import DEFAULT_SETTINGS, TextSettings
from tallybayes.session import cut_lineage

#: Words of documents that one task joins with their weights; each needs one to three hundred bytes.
WORDS_PER_TASK = 3_000_000


def left_out(counts: DataFrame, keys: Sequence[str], value: str, folds: int, fold: str = "fold") -> DataFrame:
    """(fold, keys..., value): for every fold the sum of ``value`` over all other folds, where it is above 0."""
    by_fold = F.map_from_entries(F.collect_list(F.struct(fold, value)))  # at most one entry a fold
    summed = counts.groupBy(*keys).agg(F.sum(value).alias("_all"), by_fold.alias("_own"))
    each = summed.withColumn(fold, F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    rest = F.col("_all") - F.coalesce(F.col("_own")[F.col(fold)], F.lit(0))
    return each.select(fold, *keys, rest.cast("bigint").alias(value)).where(F.col(value) > 0)


def cross_validate(
    docs: DataFrame,
    keys: Sequence[str],
    folds: int,
    fold_col: str = "fold",
    label_col: str = "label",
    text_col: str = "text",
    settings: TextSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """keys + (fold, label, predicted, score): each labelled document predicted by a model of all other folds.

    ``fold_col`` holds integers from 0 to ``folds`` - 1. A document for which
    the other folds offer no class with words has a NULL prediction.
    """
    k = [*keys, "fold", "label"]
    labelled = docs.where(F.col(label_col).isNotNull()).select(
        *keys, F.col(fold_col).cast("int").alias("fold"), F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text")
    )
    words = TK.words(labelled, ["fold", "label"], settings=settings).groupBy("fold", "label", "word").agg(F.count(F.lit(1)).alias("word_count"))
    word_counts = cut_lineage(left_out(words, ["label", "word"], "word_count", folds))
    doc_counts = left_out(labelled.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("doc_count")), ["label"], "doc_count", folds)

    totals = word_counts.groupBy("fold", "label").agg(F.sum("word_count").alias("token_total"))
    n = doc_counts.groupBy("fold").agg(F.sum("doc_count").alias("n"))
    candidate = F.struct(
        "label",
        F.log10(F.col("doc_count") / F.col("n")).alias("log_prior"),
        F.log10(F.col("token_total").cast("double")).alias("log_denominator"),
    )
    cands = totals.join(doc_counts, ["fold", "label"]).join(n, "fold").groupBy("fold").agg(F.sort_array(F.collect_list(candidate)).alias("cands"))

    by_label = {r.label: r.n for r in totals.groupBy("label").agg(F.sum("token_total").alias("n")).collect()}
    labels = sorted(by_label)
    most_terms = sum(by_label.values()) // max(1, folds - 1) + labelled.count()  # a fold's words count in all other folds
    parts = 1 + most_terms // WORDS_PER_TASK
    terms = S.term_counts(labelled, k, "text", settings).repartition(parts, "fold", "word")
    posted = S.weights_by_word(word_counts, labels, ["fold", "word"]).repartition(parts, "fold", "word")
    per_doc = S.evidence_of_terms(terms, posted, k, labels, ["fold", "word"])
    scored = per_doc.join(cands, "fold", "left").select(*k, S.candidate_scores().alias("scores"))
    return S.best_class(scored, k)
