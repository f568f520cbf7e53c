"""Tokens, words, stop words, compound splitting and byte decoding."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallybayes.functions.text import decode_utf8, is_valid_utf8
from tallybayes.operators import tokens as TK


def _words(spark, text, settings=TK.DEFAULT_SETTINGS):
    df = spark.createDataFrame([(1, text)], "id int, text string")
    return [r.word for r in TK.words(df, ["id"], settings=settings).collect()]


def _tokens(spark, text):
    df = spark.createDataFrame([(1, text)], "id int, text string")
    return [r.token for r in TK.tokenize(df, ["id"]).collect()]


def test_words_keep_case_and_drop_punctuated_tokens(spark):
    text = "The THE the In in And AND x said.the wrap-up 42 end. café Ok ok"
    assert _words(spark, text) == ["THE", "In", "And", "Ok", "ok"]


def test_only_six_ascii_separators_split(spark):
    assert _tokens(spark, "aa\u000bbb") == ["aa", "bb"]
    assert _tokens(spark, "aa\u00a0bb") == ["aa\u00a0bb"]
    assert _tokens(spark, "  aa\t\r\n\fbb  ") == ["aa", "bb"]
    assert _words(spark, "aa\u00a0bb") == []


def test_line_separator_is_not_forgiven(spark):
    assert _words(spark, "ab\u2028") == []
    assert _words(spark, "ab\u0085 cd") == ["cd"]


def test_null_and_empty_text_have_no_tokens(spark):
    assert _tokens(spark, None) == []
    assert _tokens(spark, "") == []
    assert _tokens(spark, " \n ") == []


def test_compound_splitting(spark):
    on = TK.TextSettings(split_compounds=True)
    assert _words(spark, "said.the wrap-up 1.5big-deal", on) == ["said", "wrap", "up"]
    assert _words(spark, "end. a-b.cd x-y", on) == ["end", "cd"]


def test_document_lengths_keep_empty_documents(spark):
    df = spark.createDataFrame(
        [(1, "aa bb 42 the"), (2, None), (3, ""), (4, "x y")], "doc_id int, text string"
    )
    got = {r.doc_id: (r.tokens, r.words) for r in TK.document_lengths(df, ["doc_id"]).collect()}
    assert got == {1: (4, 2), 2: (0, 0), 3: (0, 0), 4: (2, 0)}


def test_stop_words_from_a_table_match_exactly(spark):
    docs = spark.createDataFrame([(1, "the The THE and ok")], "doc_id int, text string")
    # A made-up user-edited list: spaces and case matter, NULL and '' match nothing.
    stops = spark.createDataFrame([(" the",), ("THE",), ("",), (None,), ("ok",), ("ok",)], "word string")
    got = sorted(r.word for r in TK.words_with_stop_table(docs, ["doc_id"], stops).collect())
    assert got == ["The", "and", "the"]


def test_rejected_tokens_reasons(spark):
    df = spark.createDataFrame([("A", "the x 42 end. aa aa the")], "label string, text string")
    got = {(r.token, r.reason): r.n for r in TK.rejected_tokens(df).collect()}
    assert got == {("the", "stop_word"): 2, ("x", "pattern"): 1, ("42", "pattern"): 1, ("end.", "pattern"): 1}


def test_decode_tolerates_bad_bytes(spark):
    # Made-up bytes: 'ab', a space and one invalid byte.
    df = spark.createDataFrame([(bytearray(b"ab \xff"),)], "content binary")
    row = df.select(decode_utf8("content").alias("t"), is_valid_utf8("content").alias("ok")).first()
    assert row.t == "ab �" and row.ok is False
    words = TK.words(df.select(F.lit(1).alias("id"), decode_utf8("content").alias("text")), ["id"]).collect()
    assert [r.word for r in words] == ["ab"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=30))
def test_decode_matches_python_replacement(spark, blobs):
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(blobs)], "i int, b binary")
    got = {r.i: (r.t, r.ok) for r in df.select("i", decode_utf8("b").alias("t"), is_valid_utf8("b").alias("ok")).collect()}
    for i, b in enumerate(blobs):
        try:
            b.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert got[i] == (b.decode("utf-8", "replace"), valid)
