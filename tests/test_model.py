"""Count model, priors and likelihoods on hand-checkable input."""

from __future__ import annotations

import pytest

from tallybayes.operators import model as M
from tests.fixtures import SCHEMA, frames


def test_counts_priors_and_likelihoods(spark):
    train, _ = frames(spark)
    m = M.fit(train)
    assert {r.label: r.doc_count for r in m.doc_counts.collect()} == {"A": 2, "B": 1}
    assert {(r.label, r.word): r.word_count for r in m.word_counts.collect()} == {
        ("A", "red"): 3, ("A", "blue"): 1, ("A", "green"): 1, ("B", "blue"): 1, ("B", "sky"): 1,
    }
    assert {r.label: r.token_total for r in m.token_totals.collect()} == {"A": 5, "B": 2}
    priors = {r.label: r.prior for r in M.class_priors(m.doc_counts).collect()}
    assert priors == pytest.approx({"A": 2 / 3, "B": 1 / 3})
    lik = {(r.label, r.word): r.likelihood for r in M.word_likelihoods(m).collect()}
    assert lik == pytest.approx(
        {("A", "red"): 0.8, ("A", "blue"): 0.4, ("A", "green"): 0.4, ("B", "blue"): 1.0, ("B", "sky"): 1.0}
    )
    unseen = {r.label: r.likelihood for r in M.unseen_likelihoods(m).collect()}
    assert unseen == pytest.approx({"A": 0.2, "B": 0.5})


def test_likelihood_can_exceed_one(spark):
    m = M.fit(spark.createDataFrame([("1", "C", "aa aa")], SCHEMA))
    assert M.word_likelihoods(m).first().likelihood == pytest.approx(1.5)


def test_class_without_words_counts_in_priors_only(spark):
    train, _ = frames(spark)
    extra = spark.createDataFrame([("n1", "N", "42")], SCHEMA)
    m = M.fit(train.unionByName(extra))
    summary = {r.label: r for r in M.model_summary(m).collect()}
    assert summary["N"].candidate is False and summary["N"].token_total == 0
    assert summary["N"].unseen_likelihood is None
    assert summary["A"].prior == pytest.approx(0.5) and summary["B"].prior == pytest.approx(0.25)
    assert sum(r.prior for r in summary.values()) == pytest.approx(1.0)


def test_null_labels_do_not_train(spark):
    train, _ = frames(spark)
    extra = spark.createDataFrame([("x", None, "red red red")], SCHEMA)
    m = M.fit(train.unionByName(extra))
    assert {r.label: r.token_total for r in m.token_totals.collect()} == {"A": 5, "B": 2}


def test_totals_equal_kept_word_occurrences(spark):
    train, _ = frames(spark)
    m = M.fit(train)
    assert sum(r.token_total for r in m.token_totals.collect()) == 7


def test_merge_adds_counts(spark):
    train, _ = frames(spark)
    m = M.fit(train)
    merged = M.merge_models(m, m)
    assert {r.label: r.doc_count for r in merged.doc_counts.collect()} == {"A": 4, "B": 2}
    assert {r.label: r.token_total for r in merged.token_totals.collect()} == {"A": 10, "B": 4}


def test_laplace_denominator_adds_vocabulary(spark):
    train, _ = frames(spark)
    m = M.fit(train, smoothing="laplace")
    unseen = {r.label: r.likelihood for r in M.unseen_likelihoods(m).collect()}
    assert unseen == pytest.approx({"A": 1 / 9, "B": 1 / 6})
