"""Quality rules: simple counts of a text and its divergence from ordinary text.

Every language's ordinary text is described by two histograms over all its
documents: how often each class of character occurs, and how often each of
its common words does. A text is kept if its counts pass fixed rules and if
both of its own histograms lie close (Jensen-Shannon distance) to those of at
least one language. Texts shorter than a minimum length are not judged by a
histogram, because a few words say little about a distribution.

Null and empty texts have counts of 0 and fail the rule on the number of
words. Rows without a language take no part in the histograms but are judged
like any other. Repeated rows and copies are judged alike, one result per
row. With no histograms at all (an empty table) only the rules count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybayes.llm.texts import WORD, code_points, distinct_words, struct_array, text_blocks

SYMBOLS = "#*$%&|<>"

#: A language's common words each make up at least this share of its words, so there are at most 500 of them.
COMMON_SHARE = 0.002

CHARACTER_CLASSES = ["lower", "upper", "other letter", "digit", "white space", "sentence mark", "symbol", "beyond the basic plane"]

RESULT = (
    "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
    "class_distance:double,word_distance:double,base_failed:boolean,kept:boolean>"
)


@dataclass(frozen=True)
class References:
    """Histograms of ordinary text, one row per language; the last word bin holds all words that are not common."""

    common_words: list[str]
    classes: np.ndarray
    words: np.ndarray


@dataclass(frozen=True)
class Limits:
    """Largest accepted distances (0 to 1), and the fewest characters and words a text is judged by."""

    class_distance: float = 0.25
    word_distance: float = 0.45
    min_chars: int = 200
    min_words: int = 50


_class_table: list[np.ndarray] = []


def _character_classes() -> np.ndarray:
    """The class of each code point of the basic plane, and one more for all others."""
    if not _class_table:
        table = np.full(0x10001, 7, np.uint8)
        for i, c in enumerate(map(chr, range(0x10000))):
            if c.isalpha():
                table[i] = 0 if c.islower() else 1 if c.isupper() else 2
            else:
                table[i] = 3 if c.isdigit() else 4 if c.isspace() else 5 if c in ".,;:!?'\"()-" else 6
        _class_table.append(table)
    return _class_table[0]


def _class_histograms(texts: list[str | None]) -> np.ndarray:
    k = len(CHARACTER_CLASSES)
    classes = _character_classes()[np.minimum(code_points(t or "" for t in texts), 0x10000)]
    text = np.repeat(np.arange(len(texts)), [len(t or "") for t in texts])
    return np.bincount(text * k + classes, minlength=len(texts) * k).reshape(-1, k)


def _count_reference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of words and (with a leading space, which no word has) of character classes, per language."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, n in counts.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(n), pa.string()), "item": list(n), "n": list(n.values())})
        counts.clear()

    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), object)
        for lang in set(langs):
            for texts in text_blocks(batch.column(0).filter(pa.array(langs == lang))):
                for text in texts:
                    counts[lang].update(WORD.findall(text))
                classes = _class_histograms(texts).sum(0).tolist()
                counts[lang].update({f" {i}": n for i, n in enumerate(classes)})
                if sum(map(len, counts.values())) > 500_000:  # so that a task's memory does not grow with its texts
                    yield from counted()
    yield from counted()


def learn_references(documents: DataFrame, text: str = "text", lang: str = "lang") -> References:
    """Count all documents that have a text and a language."""
    rows = documents.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = rows.mapInArrow(_count_reference, "lang string, item string, n long").groupBy("lang", "item").agg(F.sum("n").alias("n"))
    common = counts.groupBy("lang").agg(F.sum(F.when(~F.col("item").startswith(" "), F.col("n"))).alias("n_words")).join(counts, "lang")
    kept = common.where(F.col("item").startswith(" ") | (F.col("n") >= COMMON_SHARE * F.col("n_words"))).toPandas()
    langs = {x: i for i, x in enumerate(sorted(kept["lang"].unique()))}
    is_class = kept["item"].str.startswith(" ") if len(kept) else kept["item"].astype(bool)
    slots = {w: i for i, w in enumerate(sorted(kept["item"][~is_class].unique()))}
    classes, words = np.zeros((len(langs), len(CHARACTER_CLASSES))), np.zeros((len(langs), len(slots) + 1))
    for row in kept.itertuples():
        if row.item.startswith(" "):
            classes[langs[row.lang], int(row.item)] = row.n
        else:
            words[langs[row.lang], slots[row.item]] = row.n
            words[langs[row.lang], -1] = row.n_words
    words[:, -1] -= words[:, :-1].sum(1)
    return References(list(slots), _shares(classes), _shares(words))


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def nearest_distance(histograms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Each histogram's Jensen-Shannon distance (base 2, 0 to 1) to the nearest reference; 0 without references."""
    p = _shares(histograms)
    nearest = np.full(len(p), 0.0 if len(references) == 0 else 1.0)
    for q in references:
        middle = np.maximum((p + q) / 2, 1e-300)
        divergence = (p * np.log2(np.maximum(p, 1e-300) / middle) + q * np.log2(np.maximum(q, 1e-300) / middle)).sum(1) / 2
        nearest = np.minimum(nearest, np.sqrt(np.clip(divergence, 0, 1)))
    return nearest


def repeated_words(words: list[str], window: int = 5) -> int:
    """How many words lie in a window of ``window`` words that occurs twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(window)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for start, words_here in enumerate(windows):
        if times[words_here] > 1:
            covered += start + window - max(end, start)
            end = start + window
    return covered


def repeated_lines(text: str) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def judge(references: References, limits: Limits = Limits()) -> Callable[[str], Column]:
    """A function from a text column to a struct of its counts, distances and verdict."""

    @F.arrow_udf(RESULT)
    def judged(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_judge_block(references, limits, b) for b in text_blocks(texts)] or [_judge_block(references, limits, [])])

    return judged


def _judge_block(references: References, limits: Limits, texts: list[str | None]) -> pa.Array:
    words = [WORD.findall(t or "") for t in texts]
    distinct, places, n_words = distinct_words(words)
    word_chars = np.bincount(
        np.repeat(np.arange(len(texts)), n_words), np.fromiter(map(len, distinct), np.int64, len(distinct))[places], len(texts)
    ).astype(np.int64)
    repeats = np.fromiter(map(repeated_words, words), np.int64, len(texts))
    slots, other = {w: i for i, w in enumerate(references.common_words)}, len(references.common_words)
    slot = np.fromiter((slots.get(w, other) for w in distinct), np.int64, len(distinct))[places]
    histograms = np.bincount(np.repeat(np.arange(len(texts)), n_words) * (other + 1) + slot, minlength=len(texts) * (other + 1))
    word_distance = nearest_distance(histograms.reshape(len(texts), other + 1), references.words)
    class_distance = nearest_distance(_class_histograms(texts), references.classes)
    base_failed = (n_words < 10) | (100 * repeats > 20 * n_words)
    long_enough = np.fromiter((len(t or "") >= limits.min_chars for t in texts), bool, len(texts))
    far = (long_enough & (class_distance > limits.class_distance)) | ((n_words >= limits.min_words) & (word_distance > limits.word_distance))
    return struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=np.fromiter((sum(map((t or "").count, SYMBOLS)) for t in texts), np.int64, len(texts)),
        n_dup_lines=np.fromiter((repeated_lines(t or "") for t in texts), np.int64, len(texts)),
        n_repeat_words=repeats,
        class_distance=class_distance,
        word_distance=word_distance,
        base_failed=base_failed,
        kept=~base_failed & ~far,
    )
