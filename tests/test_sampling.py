"""The exact, reproducible stratified split."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallybayes.operators.sampling import split_census, split_corpus


def _docs(spark, sizes):
    rows = []
    i = 0
    for label, n in sizes.items():
        for _ in range(n):
            rows.append((i, label))
            i += 1
    rows.append((i, None))
    return spark.createDataFrame(rows, "doc_id long, label string")


def test_exact_quota_per_label(spark):
    docs = _docs(spark, {"CANA": 255, "CHINA": 263, "x": 1, "X": 3})
    out = split_corpus(docs, "doc_id", "label")
    got = {r.label: (r.train, r.test) for r in split_census(out.where("split IS NOT NULL"), "label", F.expr("split = 'train'")).collect()}
    assert got == {"CANA": (178, 77), "CHINA": (184, 79), "x": (0, 1), "X": (2, 1)}
    assert out.where("label IS NULL").first().split is None


def test_choice_depends_only_on_seed_and_id(spark):
    docs = _docs(spark, {"A": 500, "B": 120})
    a = {r.doc_id: r.split for r in split_corpus(docs, "doc_id", "label").collect()}
    b = {r.doc_id: r.split for r in split_corpus(docs.repartition(7).orderBy("label"), "doc_id", "label").collect()}
    c = {r.doc_id: r.split for r in split_corpus(docs, "doc_id", "label", seed=1).collect()}
    assert a == b
    assert a != c
