"""Judging every document by a model of all other documents.

No model is trained per document. A document takes part in its own class's counts
only, so its words are counted once and taken away again while it is scored: from
its class's documents and word counts, and from the vocabulary where no other
document has the word. Copies of a document are other documents and keep counting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybayes.operators import model as M
from tallybayes.operators import scoring as S
from tallybayes.operators.tokens import DEFAULT_SETTINGS, TextSettings


def _class_scores() -> Column:
    """Laplace-smoothed scores of all classes that have words without the document, as ``candidate_scores`` gives them."""

    def scored(c: Column) -> Column:
        own = c["label"] == F.col("label")
        docs = c["doc_count"] - F.when(own, 1).otherwise(0)
        words = c["token_total"] - F.when(own, F.col("n_words")).otherwise(0)
        evidence = F.when(own, F.col("own_sum")).otherwise(F.col("sums")[c["label"]])
        likelihood = evidence - F.col("n_words") * F.log10((words + F.col("vocabulary")).cast("double"))
        score = F.when((docs > 0) & (words > 0), F.log10(docs / (F.col("n_docs") - 1)) + likelihood)
        return F.struct(c["label"].alias("candidate"), score.alias("score"))

    return F.filter(F.transform("classes", scored), lambda x: x["score"].isNotNull())


def leave_one_out_scores(docs: DataFrame, keys: Sequence[str], settings: TextSettings = DEFAULT_SETTINGS) -> DataFrame:
    """keys + (label, n_words, scores) for the labelled rows of ``docs`` (keys, label, text); ``keys`` and label name a row."""
    k = [*dict.fromkeys([*keys, "label"])]
    labelled = docs.where(F.col("label").isNotNull())
    model = M.fit(labelled, settings=settings).materialize()
    labels = S.class_names(model)
    by_class = F.map_from_entries(F.collect_list(F.struct("label", "word_count")))
    found = model.word_counts.groupBy("word").agg(by_class.alias("counts"), F.sum("word_count").alias("everywhere"))

    def weight(count: Column) -> Column:
        return F.log10(count.cast("double") + 1)

    terms = S.term_counts(labelled, k, "text", settings).join(found, "word", "left")
    of_class = [F.coalesce(F.sum(F.col("tf") * weight(F.col("counts")[c])), F.lit(0.0)) for c in labels]
    sums = F.map_from_arrays(F.array(*map(F.lit, labels)).cast("array<string>"), F.array(*of_class).cast("array<double>"))
    # The extra row of every document has no counts, so it adds nothing to these sums.
    per_doc = terms.groupBy(*k).agg(
        sums.alias("sums"),
        F.coalesce(F.sum(F.col("tf") * weight(F.col("counts")[F.col("label")] - F.col("tf"))), F.lit(0.0)).alias("own_sum"),
        F.sum(F.when(F.col("everywhere").isNotNull(), F.col("tf")).otherwise(0)).alias("n_words"),
        F.count_if(F.col("everywhere") == F.col("tf")).alias("only_here"),
    )
    classes = model.doc_counts.join(model.token_totals, "label")
    listed = classes.agg(F.sort_array(F.collect_list(F.struct("label", "doc_count", "token_total")))).scalar()
    scored = per_doc.select(
        "*",
        listed.alias("classes"),
        model.doc_counts.agg(F.sum("doc_count")).scalar().alias("n_docs"),
        (M.vocabulary_size(model.word_counts).scalar() - F.col("only_here")).alias("vocabulary"),
    )
    return scored.select(*k, "n_words", _class_scores().alias("scores"))


def suspected_labels(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys + (suggested, suggested_score, label_score): documents whose own label is not among the best classes.

    ``label_score`` is NULL if no other document gives the label a word. Documents without words are left out.
    """
    own = F.filter("scores", lambda x: x["candidate"] == F.col("label"))
    suggested, top = S._best(F.col("scores"))
    judged = scores.where("n_words > 0 AND size(scores) > 0").select(
        *keys, suggested.alias("suggested"), top.alias("suggested_score"), F.try_element_at(own, F.lit(1))["score"].alias("label_score")
    )
    behind = F.col("label_score") < F.col("suggested_score") - S.TIE_TOLERANCE * F.abs("suggested_score")
    return judged.where(F.col("label_score").isNull() | behind)
