"""Choosing the words that tell most about a document's class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.operators import model as M
from tallybayes.operators import scoring as S
from tallybayes.operators import tokens as TK
from tallybayes.operators.ranking import rank_within
from tallybayes.operators.tokens import DEFAULT_SETTINGS, TextSettings
from tallybayes.session import cut_lineage

#: Decimals of a word's information. Words that are equal to these rank by spelling.
DECIMALS = 10


def word_information(docs: DataFrame, keys: Sequence[str], settings: TextSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(word, documents, information): the mutual information in bits between a document's label and whether it has the word.

    ``docs`` holds keys, label and text; every document counts, also those without words.
    """
    per_class = M.class_doc_counts(docs).withColumnRenamed("doc_count", "in_class")
    k = [*dict.fromkeys([*keys, "label"])]
    present = TK.words(docs.where(F.col("label").isNotNull()), k, settings=settings).distinct()
    having = present.groupBy("label", "word").agg(F.count(F.lit(1)).alias("having")).join(per_class, "label")
    entry = F.struct("label", "having", "in_class")
    words = having.groupBy("word").agg(F.sum("having").alias("documents"), F.sort_array(F.collect_list(entry)).alias("classes"))
    n, df = F.col("n").cast("double"), F.col("documents")

    def part(both, of_class, of_word):
        return F.when(both > 0, both / n * F.log2(both * n / (of_class * of_word))).otherwise(0.0)

    seen = F.aggregate(
        "classes",
        F.lit(0.0),
        lambda total, c: total + part(c["having"], c["in_class"], df) + part(c["in_class"] - c["having"], c["in_class"], n - df),
    )
    # All classes that never have the word together: their documents are among those without it.
    others = n - F.aggregate("classes", F.lit(0).cast("long"), lambda total, c: total + c["in_class"])
    counted = words.withColumn("n", per_class.agg(F.sum("in_class")).scalar())
    return counted.select("word", "documents", F.round(seen + part(others, others, n - df), DECIMALS).alias("information"))


def rank_words(information: DataFrame) -> DataFrame:
    """The rows with their ``rank``: most information first, equal words by spelling."""
    together = information.withColumn("_all", F.lit(0))
    return rank_within(together, "_all", [F.col("information").desc(), F.col("word")]).drop("_all")


def compare_vocabularies(
    model: M.NaiveBayesModel, ranked: DataFrame, test: DataFrame, keys: Sequence[str], sizes: Sequence[int | None]
) -> DataFrame:
    """(size, words, test_documents, correct): how well the classifier does with only the ``size`` first words of ``ranked``.

    Other words are ignored in training and test documents. A size of None
    ignores none. The test texts are cut into words once for all sizes.
    """
    k = [*dict.fromkeys([*keys, "label"])]
    terms = cut_lineage(S.term_counts(test, k, "text", model.settings))
    real = S.without_marks(terms)
    marks = terms.where(F.col("word").startswith(S._NO_WORD))
    rows = []
    for size in sizes:
        word_counts, asked = model.word_counts, terms
        if size is not None:
            kept = ranked.where(F.col("rank") <= size).select("word")
            word_counts = cut_lineage(word_counts.join(kept, "word", "left_semi").select("label", "word", "word_count"))
            asked = real.join(kept, "word", "left_semi").select(*terms.columns).unionByName(marks)
        smaller = M.NaiveBayesModel(model.doc_counts, word_counts, M.class_token_totals(word_counts), model.settings, "laplace")
        labels = S.class_names(smaller)
        per_doc = S.evidence_of_terms(asked, S.postings(smaller, labels), k, labels)
        found = S.best_class(S.apply_candidates(per_doc, S.candidates(smaller), k), k)
        rows.append(
            found.agg(F.count(F.lit(1)).alias("test_documents"), F.count_if(F.col("predicted") == F.col("label")).alias("correct")).select(
                F.lit(size).cast("int").alias("size"), M.vocabulary_size(word_counts).scalar().alias("words"), "test_documents", "correct"
            )
        )
    together = rows[0]
    for row in rows[1:]:
        together = together.unionByName(row)
    return together
