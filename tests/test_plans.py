"""Plan properties: no Python in the hot path, and results independent of physical choices."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallybayes.operators import model as M
from tallybayes.operators import scoring as S
from tallybayes.operators import tokens as TK
from tallybayes.plans import file_corpus, standard


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_and_scoring_stay_in_the_jvm(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    train = standard.training_documents(spark, tables)
    m = M.fit(train)
    plans = [_plan(m.word_counts), _plan(S.classify(standard.test_documents(spark, tables), m, ["doc_id", "label"]))]
    for p in plans:
        assert "Python" not in p and "ArrowEval" not in p


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    plan = _plan(standard.class_doc_counts(spark, tables))
    assert "ReadSchema: struct<doc_id:bigint,lang:string>" in plan
    assert "PushedFilters: [IsNotNull(doc_id), IsNotNull(lang)]" in plan


def test_results_do_not_depend_on_broadcast_or_partitioning(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    m = M.fit(standard.training_documents(spark, tables)).materialize()
    test = standard.test_documents(spark, tables)
    base = sorted(map(tuple, S.classify(test, m, ["doc_id", "label"]).collect()))
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        no_broadcast = sorted(map(tuple, S.classify(test.repartition(7), m, ["doc_id", "label"]).collect()))
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(base) == len(no_broadcast)
    for a, b in zip(base, no_broadcast):
        assert a[:3] == b[:3] and a[3] == pytest.approx(b[3], abs=1e-9)


def test_vocabulary_sketch_is_within_five_percent(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    approx = {r.label: r.distinct_words for r in file_corpus.approx_class_vocabulary(spark, tables).collect()}
    train = file_corpus.corpus(spark, tables).where(F.col("split") == "train")
    exact = {
        r.label: r.n
        for r in TK.words(train, ["label"]).groupBy("label").agg(F.countDistinct("word").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for label, n in exact.items():
        assert abs(approx[label] - n) <= 0.05 * n, label


def test_standard_split_counts(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    out = standard.split_corpus(spark, tables)
    rows = out.groupBy("label").agg(F.count_if(F.col("split") == "train").alias("t"), F.count(F.lit(1)).alias("n")).collect()
    for r in rows:
        if r.label is None:
            continue
        assert r.t == (r.n * 70) // 100
    assert out.count() == spark.read.parquet(os.path.join(tables, "documents.parquet")).count()
