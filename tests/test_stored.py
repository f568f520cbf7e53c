"""Packed corpora, stored predictions, stored models and the key/value layout."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from tallybayes.operators import model as M
from tallybayes.plans import stored
from tallybayes.plans.stored import upsert_latest
from tallybayes.sources import keyvalue as KV
from tallybayes.sources import model_store as MS
from tallybayes.sources import packed as PK
from tallybayes.sources import predictions as PR
from tests.fixtures import frames


def test_packed_corpus_copies_conflicts_and_keys(spark):
    rows = [
        ("A@1.txt", b"aa"), ("A@1.txt", b"aa"),
        ("B@2.txt", b"bb"), ("B@2.txt", b"bb\ncc\n"),
        ("KAL@OST@9.txt", b"zz"), ("NOKEY", b""),
    ]
    df = spark.createDataFrame([(k, bytearray(v)) for k, v in rows], "key string, value binary")
    got = {(r.label, r.doc_id): r for r in PK.read_packed_corpus(df).collect()}
    assert got[("A", "1.txt")].copies == 2 and got[("A", "1.txt")].text == "aa"
    assert got[("B", "2.txt")].conflicting and got[("B", "2.txt")].text is None
    assert got[("KAL", "OST@9.txt")].text == "zz"
    assert got[("NOKEY", "")].text == ""
    assert {(r.label, r.doc_id) for r in PK.usable_documents(PK.read_packed_corpus(df)).collect()} == {
        ("A", "1.txt"), ("KAL", "OST@9.txt"), ("NOKEY", "")
    }


T = dt.datetime(2026, 4, 19, 17, 0)
# Made-up prediction records from two runs, with a repeat, a late row and malformed values.
RUNS = [
    (1, "A@1.txt", "A@-5.5", T),
    (1, "A@1.txt", "A@-5.5", T),
    (1, "B@2.txt", "A@NaN", T),
    (1, "C@3.txt", "C", T),
    (1, "D@4.txt", "", T),
    (1, "E@5.txt", "E@-Infinity", T),
    (2, "A@1.txt", "B@-7.25", T + dt.timedelta(days=1)),
    (2, "B@2.txt", "B@1.5d", T - dt.timedelta(days=1)),
]


def _runs(spark):
    return spark.createDataFrame(RUNS, "run_id long, key string, value string, written_at timestamp")


def test_prediction_records_are_parsed_and_flagged(spark):
    got = {(r.run_id, r.label): r for r in PR.parse_prediction_records(_runs(spark)).collect()}
    assert len(got) == 7
    assert got[(1, "A")].score == -5.5 and not got[(1, "A")].malformed
    assert math.isnan(got[(1, "B")].score) and not got[(1, "B")].malformed
    assert got[(1, "C")].predicted == "C" and got[(1, "C")].score is None and got[(1, "C")].malformed
    assert got[(1, "D")].predicted is None and got[(1, "D")].malformed
    assert got[(1, "E")].score == float("-inf")
    assert got[(2, "B")].score is None


def test_latest_prediction_wins_and_upsert_is_idempotent(spark, scratch):
    parsed = PR.parse_prediction_records(_runs(spark))
    latest = {(r.label, r.doc_id): r for r in PR.latest_predictions(parsed).collect()}
    assert latest[("A", "1.txt")].predicted == "B" and latest[("A", "1.txt")].run_id == 2
    assert latest[("B", "2.txt")].run_id == 1
    table = os.path.join(scratch, "current")

    def rows(df):
        # NaN never equals itself; compare the text of each row instead.
        return {tuple(map(str, r)) for r in df.collect()}

    first = rows(upsert_latest(spark, parsed.where("run_id = 1"), table))
    second = rows(upsert_latest(spark, parsed, table))
    again = rows(upsert_latest(spark, parsed, table))
    assert len(first) == 5 and second == again
    assert sorted(n for n in os.listdir(table) if n.startswith("version-")) == ["version-000001", "version-000002"]
    assert {(r[0], r[1]): r[4] for r in second}[("A", "1.txt")] == "2"


def test_model_round_trip_replaces_older_model(spark, scratch):
    train, _ = frames(spark)
    path = os.path.join(scratch, "model")
    bigger = M.fit(train.unionByName(train))
    MS.save_model(
        M.NaiveBayesModel(bigger.doc_counts.repartition(5), bigger.word_counts.repartition(5), bigger.token_totals),
        path,
    )
    m = M.fit(train)
    MS.save_model(m, path)
    loaded = MS.load_model(spark, path)
    assert sorted(map(tuple, loaded.combined().collect())) == sorted(map(tuple, m.combined().collect()))
    assert loaded.settings == m.settings and loaded.smoothing == "add_one"


def test_missing_model_raises(spark, scratch):
    with pytest.raises(MS.ModelError):
        MS.load_model(spark, os.path.join(scratch, "nothing"))


def test_saved_key_value_model_is_read_and_validated(spark):
    words = spark.createDataFrame(
        [("A@red", 3), ("KAL@OST@mira", 2), ("V@big", -2147483000)], "key string, value int"
    )
    classes = spark.createDataFrame(
        [("doc_count", "A", 2), ("token_total", "A", 3), ("doc_count", "KAL@OST", 1), ("token_total", "KAL@OST", 2),
         ("doc_count", "MUTE", 4), ("token_total", "V", -2147483000), ("doc_count", "V", 1), ("token_total", "Q", 5)],
        "kind string, key string, value int",
    )
    wc = MS.read_saved_word_counts(words)
    got = {(r.label, r.word): (r.word_count, r.wrapped) for r in wc.collect()}
    assert got[("KAL@OST", "mira")] == (2, False)
    assert got[("V", "big")] == (2147484296, True)
    cc = MS.read_saved_class_counts(classes)
    problems = {(r.label, r.problem, r.detail) for r in MS.validate_saved_model(wc, cc).collect()}
    assert problems == {
        ("V", "wrapped_count", "big"), ("MUTE", "no_total", None), ("Q", "no_doc_count", None),
        ("Q", "total_mismatch", "0"), ("KAL@OST", "at_in_label", None),
    }
    with pytest.raises(MS.ModelError, match="Q"):
        MS.require_scorable(MS.validate_saved_model(wc, cc))


def test_key_value_export_checks_labels_and_counts(spark, scratch):
    train, _ = frames(spark)
    ok = M.fit(train)
    records = {(r.kind, r.key): r.value for r in KV.model_records(ok).collect()}
    assert records[("word_counts", "A@red")] == 3 and records[("token_totals", "B")] == 2
    bad_label = M.fit(train.replace("A", "x@y", subset=["label"]))
    with pytest.raises(KV.ExportError, match="x@y"):
        KV.model_records(bad_label)
    big = M.NaiveBayesModel(
        ok.doc_counts, spark.createDataFrame([("A", "red", 2**31)], "label string, word string, word_count long"),
        ok.token_totals,
    )
    with pytest.raises(KV.ExportError, match="red"):
        KV.model_records(big)


def test_sequence_file_round_trip(spark, scratch):
    rows = [("A@1.txt", "A@-1.5"), ("B@2.txt", "B@-Infinity")]
    df = spark.createDataFrame(rows, "key string, value string")
    path = os.path.join(scratch, "seq")
    KV.write_records(df, path, fmt="sequence", mode="error")
    back = sorted(tuple(r) for r in KV.read_records(spark, path, fmt="sequence").collect())
    assert back == sorted(rows)


def test_prediction_records_read_back_exactly(spark):
    preds = spark.createDataFrame(
        [("A", "1", "A", -1234.5678901234567), ("B", "2", "A", float("-inf")), ("C", "3@x", "C", 1e-300)],
        "label string, doc_id string, predicted string, score double",
    )
    recs = KV.prediction_records(preds).collect()
    back = {r.key: float(r.value.split("@", 1)[1]) for r in recs}
    assert back == {"A@1": -1234.5678901234567, "B@2": float("-inf"), "C@3@x": 1e-300}


@pytest.mark.parametrize("fmt", ["parquet", "sequence"])
def test_every_kind_round_trips(spark, scratch, fmt):
    train, _ = frames(spark)
    m = M.fit(train)
    docs = spark.createDataFrame([("A", "1.txt", bytearray(b"aa \xff")), ("B", "x@y", bytearray(b""))], "label string, doc_id string, content binary")
    preds = spark.createDataFrame([("A", "1", "B", -12.5), ("B", "2", "B", float("-inf"))], "label string, doc_id string, predicted string, score double")
    tables = {"docs": docs, "doc_counts": m.doc_counts, "word_counts": m.word_counts, "token_totals": m.token_totals, "predictions": preds}
    for kind, df in tables.items():
        path = os.path.join(scratch, fmt, kind)
        KV.write_table(df, path, kind, fmt=fmt, mode="error")
        back = KV.read_table(spark, path, kind, fmt=fmt)
        assert sorted(map(tuple, back.select(*df.columns).collect())) == sorted(map(tuple, df.collect())), kind


def test_short_document_after_long_one_keeps_only_its_words(spark):
    rows = [("A@long.txt", b"alpha beta gamma delta " * 50), ("A@short.txt", b"xi")]
    df = spark.createDataFrame([(k, bytearray(v)) for k, v in rows], "key string, value binary")
    docs = {r.doc_id: r.text for r in PK.read_packed_corpus(df.coalesce(1)).collect()}
    assert docs["short.txt"] == "xi"


def test_counts_past_32_bits_are_kept_in_storage(spark, scratch):
    train, _ = frames(spark)
    m = M.fit(train)
    big = M.NaiveBayesModel(
        m.doc_counts,
        spark.createDataFrame([("A", "red", 2**31)], "label string, word string, word_count long"),
        spark.createDataFrame([("A", 2**31)], "label string, token_total long"),
    )
    path = os.path.join(scratch, "big")
    MS.save_model(big, path)
    assert MS.load_model(spark, path).word_counts.first().word_count == 2**31


def test_label_with_at_sign_trains_and_scores(spark):
    from tallybayes.operators import scoring as S

    docs = spark.createDataFrame([("1", "x@y", "aa bb"), ("2", "z", "cc")], "doc_id string, label string, text string")
    preds = S.classify(docs, M.fit(docs), ["doc_id", "label"]).collect()
    assert {r.doc_id: r.predicted for r in preds} == {"1": "x@y", "2": "z"}


def test_merged_model_follows_contents_and_not_file_times(spark, scratch):
    def tables(files, words=(("A@aa", 2), ("NEW@cc", 4)), hour=0):
        """Made-up tables: a saved model and a listing of training files."""
        time = dt.datetime(2026, 1, 5, hour)
        listing = [(f"/corpus/train/{path}", time, len(text), bytearray(text.encode())) for path, text in files.items()]
        schema = "path string, modification_time timestamp, length long, content binary"
        spark.createDataFrame(listing, schema).write.mode("overwrite").parquet(f"{scratch}/news_files.parquet")
        spark.createDataFrame(list(words), "key string, value int").write.mode("overwrite").parquet(f"{scratch}/saved_word_counts.parquet")
        counts = [("doc_count", "A", 1), ("token_total", "A", 2), ("token_total", "NEW", 4)]
        spark.createDataFrame(counts, "kind string, key string, value int").write.mode("overwrite").parquet(f"{scratch}/saved_class_counts.parquet")
        return {(r.label, r.word): (r.word_count, r.doc_count, r.token_total) for r in stored.update_saved_model(spark, scratch).collect()}

    first = {("A", "aa"): (3, 2, 4), ("A", "bb"): (1, 2, 4), ("NEW", "cc"): (4, 0, 4)}
    assert tables({"A/1": "aa bb"}) == first
    assert tables({"A/1": "aa bb"}, hour=5) == first
    assert tables({"A/1": "aa"}) == {("A", "aa"): (3, 2, 3), ("NEW", "cc"): (4, 0, 4)}
    assert tables({"A/1": "aa"}, words=[("A@zz", 2), ("NEW@cc", 4)])[("A", "zz")] == (2, 2, 3)
