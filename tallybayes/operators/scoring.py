"""Scoring documents against candidate classes, and picking the best class.

For document d and candidate c the score is

    log10(D(c)/N) + sum over word occurrences w of log10((n(c, w) + 1) / den(c))

with n = 0 for a word unseen in c and den(c) = T(c) (or T(c) + V). Written
per document it is

    log10(D(c)/N) + S(d, c) - L(d) * log10(den(c))

where L(d) counts the document's word occurrences and S(d, c) sums
log10(n(c, w) + 1) over the occurrences of words that c has seen. Unseen
words add nothing to S, so only observed (word, class) pairs are ever
joined.

Physical plan:

1. Documents are partitioned by their key, and each document's repeated words
   are counted within its row before anything else happens. One extra word that
   is no word keeps documents without words.
2. Each distinct word of a document joins the word's *posting*: one row per
   vocabulary word holding log10(n + 1) for every class. Adaptive execution
   broadcasts the postings when their measured size allows, and otherwise
   splits skewed partitions.
3. Each document's rows are added up into one row with one sum per class. No
   step has a row per word and class, nor a document x class join.
4. The sums are combined with the candidate list (a scalar subquery holding
   one entry per class, computed once) into an array of scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybayes.operators.model import NaiveBayesModel, denominators
from tallybayes.functions import text as T
from tallybayes.operators.tokens import _token_array, _word_array, word_filter

# Scores this close (relative to the best) count as tied; the smaller label wins.
TIE_TOLERANCE = 1e-9


class UnknownClassError(ValueError):
    """A requested candidate class is not a trained class with words."""


def candidates(model: NaiveBayesModel, classes: Iterable[str] | None = None) -> DataFrame:
    """(label, log_prior, log_denominator) for every class that can be scored.

    Candidates are classes with a positive document count and word total.
    Priors keep N as the sum over all classes, including those that are not
    candidates. With
    ``classes`` the list is restricted (listed once each) and any class that
    is not a candidate raises :class:`UnknownClassError` naming it.
    """
    dc = model.doc_counts
    n = dc.agg(F.sum("doc_count").cast("double")).scalar()
    per_class = denominators(model).join(dc.where(F.col("doc_count") > 0), "label")
    cands = per_class.select(
        "label",
        F.log10(F.col("doc_count").cast("double") / n).alias("log_prior"),
        F.log10(F.col("denominator").cast("double")).alias("log_denominator"),
    )
    if classes is None:
        return cands
    wanted = list(dict.fromkeys(str(c) for c in classes))
    spark = model.doc_counts.sparkSession
    req = spark.createDataFrame([(c,) for c in wanted], "label string")
    missing = [r.label for r in req.join(cands, "label", "left_anti").collect()]
    if missing:
        raise UnknownClassError(
            "requested classes are not trained classes with words: " + ", ".join(sorted(missing))
        )
    return cands.where(F.col("label").isin(*wanted))


def candidate_row(cands: DataFrame) -> DataFrame:
    """All candidates gathered into one row: ``cands`` array<struct<label, log_prior, log_denominator>>.

    Holds one entry per class, so its size is bounded by the class count,
    not by the corpus.
    """
    return cands.agg(
        F.sort_array(F.collect_list(F.struct("label", "log_prior", "log_denominator"))).alias("cands")
    )


def candidate_list(cands: DataFrame) -> Column:
    """The candidate row as a scalar subquery: computed once, attached to every document row."""
    return candidate_row(cands).scalar()


def class_names(model: NaiveBayesModel) -> list[str]:
    """The classes with words, in order; there are few of them."""
    return sorted(r.label for r in model.token_totals.select("label").distinct().collect())


def _names_array(labels: Sequence[str]) -> Column:
    return F.array(*map(F.lit, labels)).cast("array<string>")


def postings(model: NaiveBayesModel, labels: list[str]) -> DataFrame:
    """(word, weights): one row per vocabulary word with log10(n + 1) for each of ``labels``, 0 where the class lacks it."""
    return weights_by_word(model.word_counts, labels)


def weights_by_word(word_counts: DataFrame, labels: list[str], keys: Sequence[str] = ("word",)) -> DataFrame:
    """As :func:`postings`, one row per value of ``keys``."""
    weight = F.log10(F.col("word_count").cast("double") + 1)
    by_class = F.map_from_entries(F.collect_list(F.struct("label", weight)))
    found = word_counts.groupBy(*keys).agg(by_class.alias("by_class"))
    return found.select(*keys, F.transform(_names_array(labels), lambda c: F.coalesce(F.col("by_class")[c], F.lit(0.0))).alias("weights"))


#: Begins the extra word that every document gets. No classifier word has a space, so it joins no posting.
_NO_WORD = " "


def term_counts(docs: DataFrame, keys: list[str], text_col: str, settings) -> DataFrame:
    """keys + (word, tf), with one extra row per document whose word begins with a space.

    Rows with equal keys are one document. Its words are sorted and counted within its own
    row, so a task holds the words of one document at a time, however many documents it reads.
    """
    extra = F.concat(F.lit(_NO_WORD), F.pmod(F.xxhash64(*keys), F.lit(1024)).cast("string"))
    together = docs.groupBy(*keys).agg(F.array_join(F.collect_list(text_col), " ").alias("_text"))
    words = F.flatten(F.transform(_token_array("_text"), T.compound_pieces)) if settings.split_compounds else _word_array("_text")
    in_order = together.select(*keys, F.sort_array(F.concat(F.array(extra), words)).alias("_words"))
    place = F.sequence(F.lit(0), F.size("_words") - 1)
    last = F.filter(place, lambda i: ~F.get("_words", i + 1).eqNullSafe(F.get("_words", i)))  # where each distinct word ends
    ended = in_order.select(*keys, "_words", last.alias("_last"))
    counted = F.transform(
        "_last", lambda i, n: F.struct(F.get("_words", i).alias("word"), (i - F.coalesce(F.get("_last", n - 1), F.lit(-1))).cast("long").alias("tf"))
    )
    terms = ended.select(*keys, F.inline(counted))
    kept = word_filter("word", settings) if settings.split_compounds else ~T.is_stop_word("word", settings.stop_words)
    return terms.where(F.col("word").startswith(_NO_WORD) | kept)


def without_marks(terms: DataFrame) -> DataFrame:
    """The rows of :func:`term_counts` that stand for real words."""
    return terms.where(~F.col("word").startswith(_NO_WORD))


def evidence_sums(
    docs: DataFrame,
    model: NaiveBayesModel,
    keys: Sequence[str] | str,
    text_col: str = "text",
) -> DataFrame:
    """keys + (n_words, sums map<label, S>) per document.

    n_words is L(d), the document's word occurrences; ``sums`` maps each class
    with words to S(d, c). Independent of smoothing and candidate list, so
    several scorings can share it. The class names are read first; there are
    few of them.
    """
    k = [keys] if isinstance(keys, str) else list(keys)
    labels = class_names(model)
    return evidence_of_terms(term_counts(docs, k, text_col, model.settings), postings(model, labels), k, labels)


def evidence_of_terms(terms: DataFrame, posted: DataFrame, keys: Sequence[str], labels: list[str], on: Sequence[str] = ("word",)) -> DataFrame:
    """As :func:`evidence_sums`, from the rows of :func:`term_counts` and postings that are joined by ``on``."""
    joined = terms.join(posted, list(on), "left")
    added = joined.groupBy(*keys).agg(*(x.alias(name) for name, x in evidence_columns(F.col("tf"), len(labels)).items()))
    return named_evidence(added, keys, labels)


def evidence_columns(tf: Column, classes: int) -> dict[str, Column]:
    """The sums over a document's joined terms: its words, and the evidence for each class. Terms with a NULL ``tf`` add nothing."""
    n_words = F.sum(F.when(~F.col("word").startswith(_NO_WORD), F.coalesce(tf, F.lit(0))).otherwise(0)).cast("long")
    return {"n_words": n_words} | {f"s{i}": F.coalesce(F.sum(tf * F.col("weights")[i]), F.lit(0.0)) for i in range(classes)}


def named_evidence(added: DataFrame, keys: Sequence[str], labels: Sequence[str], prefix: str = "") -> DataFrame:
    """keys + (n_words, sums map<label, S>) from the columns of :func:`evidence_columns`, stored under ``prefix``."""
    sums = F.array(*(F.col(f"{prefix}s{i}") for i in range(len(labels)))).cast("array<double>")
    return added.select(*keys, F.col(f"{prefix}n_words").alias("n_words"), F.map_from_arrays(_names_array(labels), sums).alias("sums"))


def apply_candidates(per_doc: DataFrame, cands: DataFrame, keys: Sequence[str] | str, out: str = "scores") -> DataFrame:
    """Turn evidence sums into a sorted ``scores`` array<struct<candidate, score>> per document."""
    k = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in per_doc.columns if c not in (*k, "n_words", "sums", "cands")]
    with_cands = per_doc.select(*k, *rest, "n_words", "sums", candidate_list(cands).alias("cands"))
    return with_cands.select(*k, *rest, "n_words", "sums", candidate_scores().alias(out))


def candidate_scores() -> Column:
    """The ``scores`` array of a row that holds ``cands`` beside its evidence sums."""
    return F.transform(
        F.col("cands"),
        lambda c: F.struct(
            c["label"].alias("candidate"),
            (
                c["log_prior"]
                + F.coalesce(F.col("sums")[c["label"]], F.lit(0.0))
                - F.col("n_words") * c["log_denominator"]
            ).alias("score"),
        ),
    )


def document_scores(
    docs: DataFrame,
    model: NaiveBayesModel,
    keys: Sequence[str] | str,
    text_col: str = "text",
    classes: Iterable[str] | None = None,
) -> DataFrame:
    """keys + ``scores`` array<struct<candidate, score>> sorted by candidate, one row per document."""
    k = [keys] if isinstance(keys, str) else list(keys)
    per_doc = evidence_sums(docs, model, k, text_col)
    return apply_candidates(per_doc, candidates(model, classes), k).select(*k, "scores")


def score_documents(
    docs: DataFrame,
    model: NaiveBayesModel,
    keys: Sequence[str] | str,
    text_col: str = "text",
    classes: Iterable[str] | None = None,
) -> DataFrame:
    """keys + (candidate, score): one row per document and candidate."""
    k = [keys] if isinstance(keys, str) else list(keys)
    s = document_scores(docs, model, k, text_col, classes)
    return s.select(*k, F.explode("scores").alias("x")).select(*k, "x.candidate", "x.score")


def _best(scores: Column) -> tuple[Column, Column]:
    """(best label, best score) of a scores array under the tie rule."""
    top = F.array_max(F.transform(scores, lambda x: x["score"]))
    tied = F.filter(scores, lambda x: x["score"] >= top - F.lit(TIE_TOLERANCE) * F.abs(top))
    label = F.array_min(F.transform(tied, lambda x: x["candidate"]))
    return label, top


def best_class(scores: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """keys + (predicted, score) from the per-document scores array.

    The best score wins; scores within a relative 1e-9 of it are tied and the
    smallest label (UTF-8 byte order) among them is predicted.
    """
    k = [keys] if isinstance(keys, str) else list(keys)
    label, top = _best(F.col("scores"))
    return scores.select(*k, label.alias("predicted"), top.alias("score"))


def score_margins(scores: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """keys + best and runner-up classes, their scores and the gap between them."""
    k = [keys] if isinstance(keys, str) else list(keys)
    label, top = _best(F.col("scores"))
    step = scores.select(*k, "scores", label.alias("predicted"), top.alias("best_score"))
    others = F.filter(F.col("scores"), lambda x: x["candidate"] != F.col("predicted"))
    label2, top2 = _best(others)
    return step.select(
        *k,
        "predicted",
        "best_score",
        label2.alias("runner_up"),
        top2.alias("second_score"),
        (F.col("best_score") - top2).alias("gap"),
    )


def candidate_pairs(
    docs: DataFrame,
    model: NaiveBayesModel,
    keys: Sequence[str] | str,
    classes: Iterable[str] | None = None,
) -> DataFrame:
    """keys + candidate: every document paired with every candidate class."""
    k = [keys] if isinstance(keys, str) else list(keys)
    labels = candidate_list(candidates(model, classes))["label"]
    return docs.select(*k, F.explode(labels).alias("candidate"))


def word_evidence(
    docs: DataFrame,
    model: NaiveBayesModel,
    keys: Sequence[str] | str,
    text_col: str = "text",
    classes: Iterable[str] | None = None,
) -> DataFrame:
    """keys + (candidate, word, tf, log_likelihood) per document, distinct word and candidate.

    log_likelihood = log10((n + 1) / den) with n = 0 when the candidate never
    saw the word. Documents without words have no rows.
    """
    k = [keys] if isinstance(keys, str) else list(keys)
    tf = without_marks(term_counts(docs, k, text_col, model.settings))
    labels = class_names(model)
    weights = F.map_from_arrays(_names_array(labels), "weights")
    ev = F.transform(
        F.col("cands"),
        lambda c: F.struct(
            c["label"].alias("candidate"),
            (F.coalesce(F.col("weights")[c["label"]], F.lit(0.0)) - c["log_denominator"]).alias("log_likelihood"),
        ),
    )
    return (
        tf.join(postings(model, labels), "word", "left")
        .select(*k, "word", "tf", weights.alias("weights"), candidate_list(candidates(model, classes)).alias("cands"))
        .select(*k, "word", "tf", F.explode(ev).alias("e"))
        .select(*k, "e.candidate", "word", "tf", "e.log_likelihood")
    )


def classify(
    docs: DataFrame,
    model: NaiveBayesModel,
    keys: Sequence[str] | str,
    text_col: str = "text",
    classes: Iterable[str] | None = None,
) -> DataFrame:
    """keys + (predicted, score): the best class of every document."""
    return best_class(document_scores(docs, model, keys, text_col, classes), keys)


def misclassified(scores: DataFrame, keys: Sequence[str] | str, label_col: str = "label") -> DataFrame:
    """keys + (predicted, score, label_score, margin) for documents predicted wrongly.

    label_score is the true class's score (NULL when it is not a candidate)
    and margin = score - label_score, how far the true class fell behind.
    Documents without a label are left out.
    """
    k = [keys] if isinstance(keys, str) else list(keys)
    label, top = _best(F.col("scores"))
    own = F.filter(F.col("scores"), lambda x: x["candidate"] == F.col(label_col))
    step = scores.select(*k, label.alias("predicted"), top.alias("score"), F.try_element_at(own, F.lit(1))["score"].alias("label_score"))
    return step.where(F.col(label_col).isNotNull() & (F.col("predicted") != F.col(label_col))).select(
        *k, "predicted", "score", "label_score", (F.col("score") - F.col("label_score")).alias("margin")
    )
