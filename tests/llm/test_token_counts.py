"""Token counts compared with the tokenizer library. All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallybayes.llm import queries, token_counts

PARTS = ["'", "s", "t", "re", "ve", "ll", "l", "e", "r", "v", " ", "  ", "\n", "\t", "a", "B", "é", "1", "٣", "!", "-", "漢", "字", "👍", "<|endoftext|>", "the", "ing", "\x1c", " "]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter(tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as f:
        return token_counts.TokenCounter(f.read())


def expected(tokenizer_path, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_counts_equal_the_library(counter, tokenizer_path):
    r = random.Random(1)
    texts = ["".join(r.choices(PARTS, k=r.randint(0, 30))) for _ in range(4000)]
    texts += [None, "", "don't 'stop' we're I'll 'l 'r '", "a" * 5000, "ab" * 3000, " " * 1000, "".join(r.choices("abcdefgh", k=20_000))]
    assert counter.count(texts).tolist() == expected(tokenizer_path, texts)
    assert counter.count([]).tolist() == []


def test_counts_do_not_depend_on_what_a_machine_remembers(counter, monkeypatch):
    r = random.Random(2)
    texts = ["".join(r.choices("abcde fgh", k=300)) for _ in range(30)]
    whole = counter.count(texts).tolist()
    monkeypatch.setattr(token_counts, "MOST_TRANSITIONS", 50)
    monkeypatch.setattr(token_counts, "MOST_KNOWN", 0)
    assert [int(counter.count([t])[0]) for t in texts] == whole


def test_scan_of_chunks_equals_single_steps():
    classes = np.random.default_rng(3).integers(0, token_counts.END + 1, 5000)
    state, starts = token_counts.NEW, set()
    for i, read in enumerate(classes.tolist()):
        state, here, before = token_counts.piece_step(state, read)
        starts |= {i} if here else set()
        starts |= {i - 1} if before else set()
    assert token_counts.pieces().piece_starts(classes.astype(np.uint8)).tolist() == sorted(starts)


def test_document_sizes(spark, tmp_path, tokenizer_path):
    texts = ["kalo mi", None, "", "ö" * 3, "word " * 3000, "word " * 3000]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, n_bytes int").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, queries.count_document_tokens(spark, str(tmp_path)).collect()))
    counts = expected(tokenizer_path, texts)
    assert found == [(i, len((t or "").encode()), n, n > 1024) for i, (t, n) in enumerate(zip(texts, counts, strict=True))]
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert queries.count_document_tokens(spark, f"{tmp_path}/none").count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"), open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        token_counts.TokenCounter(f.read())
