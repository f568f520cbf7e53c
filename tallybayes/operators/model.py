"""The naive Bayes count model and the quantities derived from it.

A model is three count tables plus its text settings:

* ``doc_counts``   (label, doc_count)          D(c), training documents per class
* ``word_counts``  (label, word, word_count)   n(c, w), word occurrences per class
* ``token_totals`` (label, token_total)        T(c), the sum of n(c, w) over w

Probabilities are derived on demand: prior D(c)/N and, by default, the
likelihood (n(c, w) + 1) / T(c), whose denominator has no vocabulary term.
``smoothing="laplace"`` switches to (n + 1) / (T + V) with V the number of
distinct training words. A class with documents but no words has no total;
it still counts in N but is never a candidate.

All three tables are aggregates with partial (map-side) combining, so a class
or word holding a large share of the corpus does not concentrate raw rows in
one task.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybayes.operators.tokens import DEFAULT_SETTINGS, TextSettings, words
from tallybayes.session import cut_lineage

SMOOTHINGS = ("add_one", "laplace")


@dataclass(frozen=True)
class NaiveBayesModel:
    doc_counts: DataFrame
    word_counts: DataFrame
    token_totals: DataFrame
    settings: TextSettings = DEFAULT_SETTINGS
    smoothing: str = "add_one"
    # True when token_totals is computed from word_counts (trained models);
    # stored models keep the totals they were saved with.
    derived_totals: bool = False

    def with_smoothing(self, smoothing: str) -> "NaiveBayesModel":
        if smoothing not in SMOOTHINGS:
            raise ValueError(f"unknown smoothing {smoothing!r}; expected one of {SMOOTHINGS}")
        return replace(self, smoothing=smoothing)

    def materialize(self) -> "NaiveBayesModel":
        """Compute the count tables once and cut their lineage.

        Training runs a single time even when scoring, summaries and storage
        all read the model, and a lost executor later does not re-run it.
        """
        wc = cut_lineage(self.word_counts)
        dc = cut_lineage(self.doc_counts)
        # Totals of a trained model are a small aggregate of the stored word
        # counts; stored totals of a saved model are kept as they are.
        tt = class_token_totals(wc) if self.derived_totals else cut_lineage(self.token_totals)
        return replace(self, doc_counts=dc, word_counts=wc, token_totals=tt)

    def combined(self) -> DataFrame:
        """(label, word, word_count, doc_count, token_total), one row per observed pair."""
        return combined_counts(self)


def fit(
    docs: DataFrame,
    label_col: str = "label",
    text_col: str = "text",
    settings: TextSettings = DEFAULT_SETTINGS,
    smoothing: str = "add_one",
) -> NaiveBayesModel:
    """Train the count model from labelled documents (NULL labels are left out)."""
    train = docs.where(F.col(label_col).isNotNull())
    dc = class_doc_counts(train, label_col)
    wc = class_word_counts(train, label_col, text_col, settings)
    tt = class_token_totals(wc)
    return NaiveBayesModel(dc, wc, tt, settings, derived_totals=True).with_smoothing(smoothing)


def class_doc_counts(docs: DataFrame, label_col: str = "label") -> DataFrame:
    """D(c): documents per label, including those with no words. Reads no text."""
    return (
        docs.where(F.col(label_col).isNotNull())
        .groupBy(F.col(label_col).cast("string").alias("label"))
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )


def class_word_counts(
    docs: DataFrame,
    label_col: str = "label",
    text_col: str = "text",
    settings: TextSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """n(c, w): occurrences (not documents) of each word per label."""
    labelled = docs.where(F.col(label_col).isNotNull()).select(
        F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text")
    )
    return (
        words(labelled, ["label"], "text", settings)
        .groupBy("label", "word")
        .agg(F.count(F.lit(1)).alias("word_count"))
    )


def class_token_totals(word_counts: DataFrame) -> DataFrame:
    """T(c): kept word occurrences per label; labels without words have no row."""
    return word_counts.groupBy("label").agg(F.sum("word_count").cast("bigint").alias("token_total"))


def class_priors(doc_counts: DataFrame) -> DataFrame:
    """(label, doc_count, prior) with prior D(c)/N, unsmoothed.

    N is a scalar subquery over the class table: one value computed once and
    attached to every class row, with no join.
    """
    n = doc_counts.agg(F.sum("doc_count").cast("double")).scalar()
    return doc_counts.select("label", "doc_count", (F.col("doc_count").cast("double") / n).alias("prior"))


def vocabulary_size(word_counts: DataFrame) -> DataFrame:
    """One row with V, the number of distinct words over all classes."""
    return word_counts.select("word").distinct().agg(F.count(F.lit(1)).alias("vocabulary"))


def denominators(model: NaiveBayesModel) -> DataFrame:
    """(label, token_total, denominator): T(c), or T(c) + V with Laplace smoothing."""
    tt = model.token_totals.where(F.col("token_total") > 0)
    if model.smoothing == "laplace":
        v = vocabulary_size(model.word_counts).scalar()
        return tt.select("label", "token_total", (F.col("token_total") + v).alias("denominator"))
    return tt.select("label", "token_total", F.col("token_total").alias("denominator"))


def word_likelihoods(model: NaiveBayesModel) -> DataFrame:
    """(label, word, word_count, token_total, likelihood) for every observed pair.

    The per-class table is small next to the word counts; the join is left to
    adaptive execution, which broadcasts it when its measured size allows.
    """
    d = denominators(model)
    return model.word_counts.join(d, "label").select(
        "label",
        "word",
        "word_count",
        "token_total",
        ((F.col("word_count") + 1).cast("double") / F.col("denominator").cast("double")).alias("likelihood"),
    )


def unseen_likelihoods(model: NaiveBayesModel) -> DataFrame:
    """(label, token_total, likelihood): the likelihood of a word the class never saw."""
    return denominators(model).select(
        "label", "token_total", (F.lit(1.0) / F.col("denominator").cast("double")).alias("likelihood")
    )


def combined_counts(model: NaiveBayesModel) -> DataFrame:
    """Word counts with their label's doc_count and token_total attached; a missing count is 0."""
    per_class = model.doc_counts.join(model.token_totals, "label", "full")
    return model.word_counts.join(per_class, "label", "left").select(
        "label",
        "word",
        F.col("word_count").cast("bigint").alias("word_count"),
        F.coalesce("doc_count", F.lit(0)).cast("bigint").alias("doc_count"),
        F.coalesce("token_total", F.lit(0)).cast("bigint").alias("token_total"),
    )


def model_summary(model: NaiveBayesModel) -> DataFrame:
    """Per training label: documents, prior, word total, vocabulary, unseen likelihood."""
    priors = class_priors(model.doc_counts)
    vocab = model.word_counts.groupBy("label").agg(F.count(F.lit(1)).alias("distinct_words"))
    tt = F.coalesce(F.col("token_total"), F.lit(0)).cast("bigint")
    return (
        priors.join(model.token_totals, "label", "left")
        .join(vocab, "label", "left")
        .select(
            "label",
            F.col("doc_count").cast("bigint").alias("doc_count"),
            "prior",
            tt.alias("token_total"),
            F.coalesce(F.col("distinct_words"), F.lit(0)).cast("bigint").alias("distinct_words"),
            F.when(tt > 0, F.lit(1.0) / tt.cast("double")).alias("unseen_likelihood"),
            (tt > 0).alias("candidate"),
        )
    )


def merge_models(a: NaiveBayesModel, b: NaiveBayesModel) -> NaiveBayesModel:
    """Add two models' counts class by class and word by word (missing counts as 0)."""
    dc = (
        a.doc_counts.unionByName(b.doc_counts)
        .groupBy("label")
        .agg(F.sum("doc_count").cast("bigint").alias("doc_count"))
    )
    wc = (
        a.word_counts.unionByName(b.word_counts)
        .groupBy("label", "word")
        .agg(F.sum("word_count").cast("bigint").alias("word_count"))
    )
    tt = (
        a.token_totals.unionByName(b.token_totals)
        .groupBy("label")
        .agg(F.sum("token_total").cast("bigint").alias("token_total"))
    )
    return NaiveBayesModel(dc, wc, tt, a.settings, a.smoothing)


def top_class_words(model: NaiveBayesModel, k: int = 10) -> DataFrame:
    """(label, rank, word, word_count, log_ratio): each class's k most telling words.

    log_ratio = log10((n(c, w) + 1) / T(c)) - log10((n(not c, w) + 1) / T(not c)),
    how much likelier the word is in the class than in all other classes
    together under the add-one numerator. Ties go to the smaller word. The
    per-class ranking is a row_number window that Spark limits per task
    before the shuffle, so a large class never ranks its whole vocabulary
    in one task.
    """
    word_totals = model.word_counts.groupBy("word").agg(F.sum("word_count").alias("_all"))
    grand = model.token_totals.agg(F.sum("token_total")).scalar()
    rest_total = grand - F.col("token_total")
    rest_count = F.col("_all") - F.col("word_count")
    ratio = F.log10((F.col("word_count") + 1) / F.col("token_total")) - F.log10(
        (rest_count + 1) / F.nullif(rest_total, F.lit(0))
    )
    scored = (
        model.word_counts.join(word_totals, "word")
        .join(model.token_totals, "label")
        .select("label", "word", "word_count", ratio.alias("log_ratio"))
    )
    w = Window.partitionBy("label").orderBy(F.col("log_ratio").desc_nulls_last(), F.col("word"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("label", "rank", "word", F.col("word_count").cast("bigint").alias("word_count"), "log_ratio")
    )
