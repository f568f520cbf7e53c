"""Choosing the classifier's settings by trying every combination on held-back documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybayes.functions import text as T
from tallybayes.operators import model as M
from tallybayes.operators import scoring as S
from tallybayes.operators import tokens as TK
from tallybayes.operators.tokens import TextSettings
from tallybayes.session import cut_lineage


#: Stop lists whose evidence is added up together; more would make too many columns.
LISTS_AT_ONCE = 8


def _evidence_by_list(terms: DataFrame, posted: DataFrame, keys: Sequence[str], labels: Sequence[str], stop_lists: Mapping[int, Sequence[str]]) -> dict[int, DataFrame]:
    """What :func:`scoring.evidence_of_terms` gives for the words outside each stop list; several lists share one join."""
    joined, found, ids = terms.join(posted, "word", "left"), {}, list(stop_lists)
    for start in range(0, len(ids), LISTS_AT_ONCE):
        together = ids[start : start + LISTS_AT_ONCE]
        sums = []
        for i, list_id in enumerate(together):
            tf = F.when(~T.is_stop_word("word", stop_lists[list_id]), F.col("tf"))
            sums += [x.alias(f"_{i}_{name}") for name, x in S.evidence_columns(tf, len(labels)).items()]
        added = cut_lineage(joined.groupBy(*keys).agg(*sums))
        for i, list_id in enumerate(together):
            found[list_id] = S.named_evidence(added, keys, labels, f"_{i}_")
    return found


def _right(scores: str) -> Column:
    return F.count_if(S._best(F.col(scores))[0] == F.col("label"))


def try_settings(train: DataFrame, validation: DataFrame, keys: Sequence[str], stop_lists: Mapping[int, Sequence[str]]) -> DataFrame:
    """(list_id, split_compounds, smoothing, validated, correct) for every stop list, with and without compound splitting, by both smoothings.

    Both tables hold keys, label and text. Their texts are cut into words once
    with and once without compound splitting. A stop list then only leaves words
    out of these counts and changes no other word's weight, so the lists share the
    join of words and weights. The smoothings share a document's evidence sums.
    """
    k = [*dict.fromkeys([*keys, "label"])]
    doc_counts = cut_lineage(M.class_doc_counts(train))
    tried = []
    for split_compounds in (False, True):
        every_word = TextSettings((), split_compounds)
        counts = cut_lineage(M.class_word_counts(train, settings=every_word))
        terms = cut_lineage(S.term_counts(validation, k, "text", every_word))
        labels = sorted(r.label for r in counts.select("label").distinct().collect())
        weights = S.weights_by_word(counts, labels)
        evidence = _evidence_by_list(terms, weights, k, labels, stop_lists)
        for list_id, stop_words in stop_lists.items():
            kept = counts.where(~T.is_stop_word("word", stop_words))
            model = M.NaiveBayesModel(doc_counts, kept, M.class_token_totals(kept))
            scored = S.apply_candidates(evidence[list_id], S.candidates(model), k, out="by_add_one")
            scored = S.apply_candidates(scored, S.candidates(model.with_smoothing("laplace")), k, out="by_laplace")
            right = scored.agg(F.count(F.lit(1)).alias("validated"), _right("by_add_one").alias("add_one"), _right("by_laplace").alias("laplace"))
            each = F.explode(F.create_map(*(x for s in M.SMOOTHINGS for x in (F.lit(s), F.col(s))))).alias("smoothing", "correct")
            tried.append(right.select(F.lit(list_id).cast("long").alias("list_id"), F.lit(split_compounds).alias("split_compounds"), "validated", each))
    together = tried[0]
    for rows in tried[1:]:
        together = together.unionByName(rows)
    return together.select("list_id", "split_compounds", "smoothing", "validated", "correct")
