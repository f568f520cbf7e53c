"""Language identification of whole, possibly mixed-language texts.

Each word is scored under every language by its character trigrams; the
word's script first narrows the candidates to languages written in it. A
Viterbi pass over the word scores, with a penalty for switching language,
labels the spans of a text, and the language holding most letters is the
text's language.

Nulls, texts without letters: language ``und``, score 0, no spans. Languages
with equally many letters: the smaller name. Repeated rows and copies are
scored alike, one result per row. A table without labelled texts gives a
model that answers ``und`` to everything.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybayes.llm.texts import code_points, distinct_words, sample_by_hash, struct_array, text_blocks

UNKNOWN = "und"

#: First code points of script ranges; a letter belongs to the last range starting at or before it.
#: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic, Thai and Lao, Tibetan and Burmese,
#: Georgian, Hangul letters, Ethiopic and others, Latin and Greek additions, symbols, kana, Han, Yi, Hangul, others.
SCRIPT_STARTS = np.array(
    [0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0xF00, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x2000, 0x3040,
     0x3400, 0xA000, 0xAC00, 0xD7B0]
)
LATIN_ADDITIONS = 12

#: Trigrams are counted in this many hashed cells, so a model has a fixed size per language.
CELLS = 1 << 16

RESULT = "struct<lang:string,score:double,spans:array<struct<lang:string,words:int>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log-probabilities (cells x languages) and the scripts each language is written in (scripts x languages)."""

    languages: list[str]
    log_probability: np.ndarray
    written_in: np.ndarray


def only_letters(run: str) -> str:
    """The letters of a run of characters; signs that stand for numbers are none."""
    return run if run.isalpha() else "".join(filter(str.isalpha, run))


def letter_words(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """As ``distinct_words``, for the lower-case letters of each run between white space; runs without letters are left out."""
    runs, places, lengths = distinct_words([t.lower().split() if t else [] for t in texts])
    letters = [only_letters(run) for run in runs]
    has_letters = np.fromiter(map(bool, letters), bool, len(letters))
    kept = has_letters[places]
    document = np.repeat(np.arange(len(texts)), lengths)[kept]
    new_places = np.cumsum(has_letters) - 1
    return [x for x in letters if x], new_places[places[kept]], np.bincount(document, minlength=len(texts))


def _trigram_cells(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The cells of all trigrams of the words, each word between two marks, and where each word's trigrams start."""
    points = code_points(f"\x02{w}\x03" for w in words).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 2)
    mixed = (points[:-2] * np.uint64(0x9E3779B1) + points[1:-1]) * np.uint64(0x85EBCA6B) + points[2:]
    mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
    inside = np.ones(len(points), bool)
    inside[ends - 1] = inside[ends - 2] = False  # trigrams may not run into the next word
    return mixed[inside[:-2]].astype(np.int64), np.cumsum(lengths) - lengths


def _scripts(words: list[str]) -> np.ndarray:
    first = np.fromiter((ord(w[0]) for w in words), np.int64, len(words))
    scripts = np.searchsorted(SCRIPT_STARTS, first, "right") - 1
    return np.where(scripts == LATIN_ADDITIONS, 0, scripts)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language of a task's texts: occurrences per trigram cell and, after the cells, per script."""
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(CELLS + len(SCRIPT_STARTS), np.int64))
    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), object)
        for lang in set(langs):
            for texts in text_blocks(batch.column(0).filter(pa.array(langs == lang))):
                distinct, words, _ = letter_words(texts)
                if distinct:
                    times = np.bincount(words, minlength=len(distinct))
                    cells, _ = _trigram_cells(distinct)
                    weights = np.repeat(times, np.fromiter(map(len, distinct), np.int64, len(distinct)))
                    counts[lang] += np.bincount(cells, weights, len(counts[lang])).astype(np.int64)
                    counts[lang] += np.bincount(CELLS + _scripts(distinct), times, len(counts[lang])).astype(np.int64)
    for lang, n in counts.items():
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()), "cell": used, "n": n[used]})


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", most_documents: int = 20_000) -> LanguageModel:
    """Learn from the rows with a text and a language, or from about ``most_documents`` of them if there are more."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    parts = sample_by_hash(rows, "text", most_documents).mapInArrow(_count_features, "lang string, cell long, n long")
    counted = parts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    table = np.zeros((CELLS + len(SCRIPT_STARTS), len(languages)))
    table[counted["cell"], counted["lang"].map({x: i for i, x in enumerate(languages)}).astype(int)] = counted["n"]
    grams, scripts = table[:CELLS] + 0.05, table[CELLS:]
    written_in = scripts >= 0.01 * scripts.sum(0)
    written_in[~written_in.any(1)] = True  # a script that no language uses leaves all of them
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), written_in)


def _word_scores(model: LanguageModel, words: list[str]) -> np.ndarray:
    cells, starts = _trigram_cells(words)
    scores = np.add.reduceat(model.log_probability[cells], starts, axis=0)
    return np.where(model.written_in[_scripts(words)], scores, scores.min(1, keepdims=True) - 50)


def best_paths(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The likeliest language of every word, where each change of language within a document costs ``penalty``.

    ``scores`` (words x languages) holds the documents one after another. The
    documents advance word by word together, the longest first, so the scores
    are first put in the order in which they are needed.
    """
    k = scores.shape[1]
    order = np.argsort(-lengths, kind="stable")
    lengths, starts = lengths[order], (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")  # documents longer than each step
    ends = np.cumsum(active)
    step_of = np.repeat(np.arange(longest), active)
    word = starts[np.arange(len(scores)) - np.repeat(ends - active, active)] + step_of
    scores = scores[word]
    before = np.empty_like(scores)  # the best path's score in each language before each word
    best = np.zeros((len(lengths), k), scores.dtype)
    steps = list(zip((ends - active).tolist(), ends.tolist(), active.tolist(), strict=True))
    for begin, end, n in steps:
        now = best[:n]
        before[begin:end] = now
        np.maximum(now, now.max(1, keepdims=True) - penalty, out=now)
        now += scores[begin:end]
    switches = before < before.max(1, keepdims=True) - penalty
    came_from = np.where(switches, before.argmax(1)[:, None], np.arange(k)).ravel()
    states, state, rows = np.empty(len(scores), np.int64), best.argmax(1), np.arange(len(lengths)) * k
    for begin, end, n in reversed(steps):
        states[begin:end] = state[:n]
        state[:n] = came_from[state[:n] + rows[:n] + begin * k]
    path = np.empty_like(states)
    path[word] = states
    return path


def identify(model: LanguageModel, penalty: float = 12.0) -> Callable[[str], Column]:
    """A function from a text column to a struct of its language, that language's share of the letters, and all spans."""

    @F.arrow_udf(RESULT)
    def identified(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_identify_block(model, penalty, b) for b in text_blocks(texts)] or [pa.array([], _TYPE)])

    return identified


_SPAN = pa.struct([("lang", pa.string()), ("words", pa.int32())])
_TYPE = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(_SPAN))])


def _identify_block(model: LanguageModel, penalty: float, texts: list[str | None]) -> pa.Array:
    distinct, words, lengths = letter_words(texts if model.languages else [None] * len(texts))
    if not distinct:
        empty = pa.array([[]] * len(texts), pa.list_(_SPAN))
        return struct_array(lang=[UNKNOWN] * len(texts), score=np.zeros(len(texts)), spans=empty).cast(_TYPE)
    path = best_paths(_word_scores(model, distinct)[words], lengths, penalty)
    document = np.repeat(np.arange(len(texts)), lengths)
    letters = np.fromiter(map(len, distinct), np.int64, len(distinct))[words]
    k = len(model.languages)
    held = np.bincount(document * k + path, letters, len(texts) * k).reshape(-1, k)
    names = np.array(model.languages, object)
    lang = np.where(lengths > 0, names[held.argmax(1)], UNKNOWN)
    score = held.max(1) / np.maximum(held.sum(1), 1)
    begins = np.flatnonzero(np.diff(document * k + path, prepend=-1))  # where a span starts
    spans = pa.StructArray.from_arrays(
        [pa.array(names[path[begins]], pa.string()), pa.array(np.diff(begins, append=len(path)), pa.int32())], fields=list(_SPAN)
    )
    offsets = np.searchsorted(document[begins], np.arange(len(texts) + 1))
    return pa.StructArray.from_arrays(
        [pa.array(lang, pa.string()), pa.array(score), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)], fields=list(_TYPE)
    )
