"""Scores, predictions, candidate lists and the sparse scoring plan."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybayes.operators import model as M
from tallybayes.operators import scoring as S
from tallybayes.operators.tokens import DEFAULT_SETTINGS
from tests.fixtures import EXPECTED_PREDICTED, EXPECTED_SCORES, SCHEMA, frames

KEYS = ["doc_id", "label"]


def test_hand_checked_scores_and_predictions(spark):
    train, test = frames(spark)
    m = M.fit(train)
    scores = S.score_documents(test, m, KEYS).collect()
    got = {}
    for r in scores:
        got.setdefault(r.doc_id, {})[r.candidate] = r.score
    for doc, exp in EXPECTED_SCORES.items():
        assert got[doc] == pytest.approx(exp, abs=1e-6)
    preds = {r.doc_id: r.predicted for r in S.classify(test, m, KEYS).collect()}
    assert preds == EXPECTED_PREDICTED


def test_word_evidence_sums_to_scores(spark):
    train, test = frames(spark)
    m = M.fit(train)
    ev = S.word_evidence(test, m, KEYS).collect()
    priors = {r.label: math.log10(r.prior) for r in M.class_priors(m.doc_counts).collect()}
    total = {}
    for r in ev:
        total[(r.doc_id, r.candidate)] = total.get((r.doc_id, r.candidate), 0.0) + r.tf * r.log_likelihood
    for r in S.score_documents(test, m, KEYS).collect():
        assert priors[r.candidate] + total.get((r.doc_id, r.candidate), 0.0) == pytest.approx(r.score, abs=1e-9)
    assert {r.doc_id for r in ev} == {"t1", "t2", "t3", "t5"}


def test_identical_classes_tie_to_smaller_label(spark):
    train = spark.createDataFrame([("1", "Zed", "aa bb"), ("2", "Abe", "aa bb")], SCHEMA)
    test = spark.createDataFrame([("t", None, "aa")], SCHEMA)
    assert S.classify(test, M.fit(train), KEYS).first().predicted == "Abe"


def test_class_subset_keeps_scores_and_rejects_unknown(spark):
    train, test = frames(spark)
    m = M.fit(train)
    preds = S.classify(test, m, KEYS, classes=["B", "B"]).collect()
    assert {r.predicted for r in preds} == {"B"}
    assert {r.doc_id: r.score for r in preds} == pytest.approx({d: s["B"] for d, s in EXPECTED_SCORES.items()}, abs=1e-6)
    with pytest.raises(S.UnknownClassError, match="Z"):
        S.candidates(m, ["A", "Z"])


def test_null_text_is_scored_on_priors(spark):
    train, _ = frames(spark)
    test = spark.createDataFrame([("n", "A", None)], SCHEMA)
    r = S.classify(test, M.fit(train), KEYS).first()
    assert r.predicted == "A" and r.score == pytest.approx(math.log10(2 / 3))


def test_margins(spark):
    train, test = frames(spark)
    rows = {r.doc_id: r for r in S.score_margins(S.document_scores(test, M.fit(train), KEYS), KEYS).collect()}
    assert rows["t1"].runner_up == "B"
    assert rows["t1"].gap == pytest.approx(-0.369911 + 1.079181, abs=1e-6)
    assert all(r.gap >= 0 for r in rows.values())


def _brute_force(train_rows, test_rows):
    """Literal naive Bayes, one log term per word occurrence and class."""
    stop = {"A", "a", "the", "an", "in", "on", "and", "The", "As", "as", "AND"}

    def words(text):
        toks = [t for t in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if t]
        return [t for t in toks if len(t) >= 2 and t.isascii() and t.isalpha() and t not in stop]

    docs, counts = {}, {}
    for _, label, text in train_rows:
        docs[label] = docs.get(label, 0) + 1
        for w in words(text):
            counts.setdefault(label, {})
            counts[label][w] = counts[label].get(w, 0) + 1
    n = sum(docs.values())
    out = {}
    for doc_id, _, text in test_rows:
        for c, wc in counts.items():
            t = sum(wc.values())
            out[(doc_id, c)] = math.log10(docs[c] / n) + sum(math.log10((wc.get(w, 0) + 1) / t) for w in words(text))
    return out


@settings(max_examples=10, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_sparse_scores_equal_brute_force(spark, seed):
    rnd = random.Random(seed)
    vocab = ["aa", "bb", "cc", "dd", "ee", "The", "the", "x", "42", "ab.cd"]
    labels = ["P", "Q", "R"]

    def text():
        return " ".join(rnd.choice(vocab) for _ in range(rnd.randint(0, 8)))

    train_rows = [(f"d{i}", rnd.choice(labels), text()) for i in range(12)]
    test_rows = [(f"t{i}", None, text()) for i in range(6)]
    exp = _brute_force(train_rows, test_rows)
    m = M.fit(spark.createDataFrame(train_rows, SCHEMA))
    got = {(r.doc_id, r.candidate): r.score for r in S.score_documents(spark.createDataFrame(test_rows, SCHEMA), m, KEYS).collect()}
    assert got.keys() == exp.keys()
    for k, v in exp.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_repeated_words_are_counted_within_a_documents_row(spark):
    rows = [(1, "bb aa bb the"), (1, "aa x-y"), (2, None), (None, "cc")]
    terms = S.term_counts(spark.createDataFrame(rows, "id long, text string"), ["id"], "text", DEFAULT_SETTINGS)
    real = sorted(map(tuple, S.without_marks(terms).collect()), key=str)
    assert real == [(1, "aa", 2), (1, "bb", 2), (None, "cc", 1)]
    assert {r.id for r in terms.collect()} == {1, 2, None}
    plan = terms._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "word#" in line]
