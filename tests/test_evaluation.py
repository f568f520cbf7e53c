"""Confusion counts and per-class, micro and macro metrics."""

from __future__ import annotations

import pytest

from tallybayes.operators import evaluation as E
from tallybayes.operators import model as M
from tallybayes.operators import scoring as S
from tests.fixtures import frames


def _published(spark):
    rows = [("CANA", "CANA")] * 79 + [("CHINA", "CANA")] * 40 + [("CHINA", "CHINA")] * 37
    return spark.createDataFrame(rows, "label string, predicted string")


def test_published_metrics(spark):
    report = {(r.scope, r.label): r for r in E.evaluation_report(_published(spark)).collect()}
    cana, china = report[("class", "CANA")], report[("class", "CHINA")]
    assert (cana.tp, cana.fn, cana.fp, cana.tn) == (79, 0, 40, 37)
    assert (china.tp, china.fn, china.fp, china.tn) == (37, 40, 0, 79)
    assert (cana.precision, cana.recall, cana.f1) == pytest.approx((0.663866, 1.0, 0.797980), abs=1e-6)
    assert (china.precision, china.recall, china.f1) == pytest.approx((1.0, 0.480519, 0.649123), abs=1e-6)
    micro, macro = report[("micro", None)], report[("macro", None)]
    assert (micro.tp, micro.fn, micro.fp, micro.tn) == (116, 40, 40, 116)
    assert (micro.precision, micro.recall, micro.f1) == pytest.approx((0.743590,) * 3, abs=1e-6)
    assert (macro.precision, macro.recall, macro.f1) == pytest.approx((0.831933, 0.740260, 0.723551), abs=1e-6)
    assert macro.tp is None and macro.label is None


def test_hand_checked_model_metrics(spark):
    train, test = frames(spark)
    preds = S.classify(test, M.fit(train), ["doc_id", "label"])
    conf = {r.label: (r.tp, r.fn, r.fp, r.tn) for r in E.confusion_counts(preds).collect()}
    assert conf == {"A": (2, 1, 1, 1), "B": (1, 1, 1, 2)}
    metrics = {r.label: r for r in E.class_metrics(E.confusion_counts(preds)).collect()}
    assert metrics["A"].f1 == pytest.approx(2 / 3) and metrics["B"].f1 == pytest.approx(0.5)
    assert E.micro_metrics(E.confusion_counts(preds)).first().f1 == pytest.approx(0.6)
    assert E.macro_metrics(E.confusion_counts(preds)).first().f1 == pytest.approx(7 / 12)


def test_never_predicted_class_gives_null_not_nan(spark):
    df = spark.createDataFrame([("X", "Y"), ("Y", "Y"), (None, "X")], "label string, predicted string")
    conf = E.confusion_counts(df)
    m = {r.label: r for r in E.class_metrics(conf).collect()}
    assert m["X"].recall == 0.0 and m["X"].precision is None and m["X"].f1 is None
    macro = E.macro_metrics(conf).first()
    assert macro.precision is None and macro.f1 is None and macro.recall == pytest.approx(0.5)


def test_counts_add_up_for_every_class(spark):
    rows = [("a", "b"), ("b", "b"), ("c", "a"), ("a", "a"), ("b", "c")]
    for r in E.confusion_counts(spark.createDataFrame(rows, "label string, predicted string")).collect():
        assert r.tp + r.fn + r.fp + r.tn == len(rows)


def test_grouped_report_matches_single_reports(spark):
    rows = [(1, "a", "a"), (1, "b", "a"), (2, "a", "b"), (2, "b", "b"), (2, "b", "b")]
    df = spark.createDataFrame(rows, "run long, label string, predicted string")
    grouped = {(r.run, r.scope, r.label): r for r in E.grouped_evaluation_report(df, "run").collect()}
    for run in (1, 2):
        single = E.evaluation_report(df.where(f"run = {run}"))
        for r in single.collect():
            g = grouped[(run, r.scope, r.label)]
            assert (g.tp, g.fn, g.fp, g.tn) == (r.tp, r.fn, r.fp, r.tn)
            for a, b in ((g.precision, r.precision), (g.recall, r.recall), (g.f1, r.f1)):
                assert (a is None and b is None) or a == pytest.approx(b)
