"""Self-training: a classifier that goes on learning from its own predictions.

The words of every document are counted once and stored; each round only joins
them with the classes predicted last, adds them up and scores again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.operators import model as M
from tallybayes.operators import scoring as S
from tallybayes.operators.tokens import DEFAULT_SETTINGS, TextSettings
from tallybayes.session import cut_lineage

MOST_ROUNDS = 10


def self_train(
    docs: DataFrame,
    id: str = "doc_id",
    label_col: str = "label",
    text_col: str = "text",
    settings: TextSettings = DEFAULT_SETTINGS,
    smoothing: str = "laplace",
    most_rounds: int = MOST_ROUNDS,
) -> DataFrame:
    """(id, first_predicted, predicted) for every document without a label; ids must be unique.

    Round 0 learns from the labelled documents alone. Each later round learns
    from all documents, the unlabelled ones under the class predicted last, until
    no prediction changes or ``most_rounds`` is reached. Both columns are NULL
    if no labelled document has a word.
    """
    rows = docs.select(id, F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text"))
    terms = cut_lineage(S.term_counts(rows, [id, "label"], "text", settings))
    labelled = cut_lineage(terms.where("label IS NOT NULL").select(id, "label").distinct())
    open_terms = terms.where("label IS NULL").drop("label")
    words = S.without_marks(terms).select(id, "word", "tf")

    def predict(known: DataFrame) -> DataFrame:
        counts = words.join(known, id).groupBy("label", "word").agg(F.sum("tf").cast("bigint").alias("word_count"))
        dc = known.groupBy("label").agg(F.count(F.lit(1)).alias("doc_count"))
        model = M.NaiveBayesModel(dc, counts, M.class_token_totals(counts), settings, derived_totals=True).with_smoothing(smoothing).materialize()
        labels = S.class_names(model)
        per_doc = S.evidence_of_terms(open_terms, S.postings(model, labels), [id], labels)
        scores = S.apply_candidates(per_doc, S.candidates(model), [id])
        return cut_lineage(S.best_class(scores, [id]).select(id, F.col("predicted").alias("label")))

    first = last = predict(labelled)
    for _ in range(most_rounds):
        now = predict(labelled.unionByName(last.where("label IS NOT NULL")))
        before = last.withColumnRenamed("label", "before")
        changed = now.join(before, id).where(~F.col("label").eqNullSafe(F.col("before"))).limit(1).count()
        last = now
        if not changed:
            break
    return first.withColumnRenamed("label", "first_predicted").join(last.withColumnRenamed("label", "predicted"), id)
