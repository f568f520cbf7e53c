"""Toxicity of whole texts by a support vector machine on a subsequence kernel.

Two words are similar if they share many subsequences of three characters,
where every character skipped costs weight; so insults with inserted, dropped
or changed characters, and new words built on a known stem, stay close to
those seen in training. A sentence is described by the similarity of its
closest word to each of a few landmark words (a Nyström map turns these into
coordinates of the kernel's feature space), and a linear support vector
machine separates the sentences. A text is as toxic as its worst sentence.

Only documents are labelled. In a toxic document the sentence that the machine
finds worst is taken as the toxic one, and the machine is trained again.

Texts may be of any length: long runs of letters are compared in pieces. A score
depends on the text alone. Null, empty and wordless texts score like a text without any suspicious word.
Labels that are null are not learned from. Without both kinds of label every
text gets the share of toxic labels (0 without labels). Repeated rows and
copies score alike, one result per row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybayes.llm.language import only_letters
from tallybayes.llm.texts import code_points, distinct_words, sample_by_hash, struct_array, text_blocks

#: The kernel: three characters within a span of five, each skipped character multiplying the weight by DECAY.
SPAN, DECAY = 5, 0.5
#: Similarities below this count as none.
FLOOR = 0.5
LANDMARKS = 64
#: Longer runs of letters are compared piece by piece; pieces overlap by half, so that a word inside lies in one of them.
LONGEST_WORD, PIECE = 40, 20
#: Lengths of word beginnings that may become landmarks, for stems that take many endings.
BEGINNINGS = (4, 6)
#: A landmark occurs in at least this many toxic texts, and so many standard deviations above its expected share of toxic texts.
FEWEST_TOXIC, LEAST_EXCESS = 4, 5.5

_OFFSETS = [(a, b, DECAY ** (b - 2)) for b in range(2, SPAN) for a in range(1, b)]


def subsequences(word: str) -> dict[str, float]:
    """The weights of a word's subsequences, with a mark before its first letter; the vector has length 1."""
    marked, weights = "^" + word, Counter()
    for a, b, weight in _OFFSETS:
        for i in range(len(marked) - b):
            weights[marked[i] + marked[i + a] + marked[i + b]] += weight
    norm = sum(w * w for w in weights.values()) ** 0.5
    return {s: w / norm for s, w in weights.items()}


def word_pieces(word: str) -> list[str]:
    """The word, or the overlapping pieces of a long one."""
    if len(word) <= LONGEST_WORD:
        return [word]
    return [word[i : i + PIECE] for i in range(0, len(word) - PIECE // 2, PIECE // 2)]


def similarity(one: dict[str, float], other: dict[str, float]) -> float:
    """The kernel of two words, from their subsequence weights: 1 for equal words, 0 without a common subsequence."""
    return sum(w * other[s] for s, w in one.items() if s in other)


def _cells(x: np.ndarray, y: np.ndarray, z: np.ndarray) -> np.ndarray:
    """A 20-bit hash of each three characters."""
    return ((x * np.uint32(0x9E3779B1) + y) * np.uint32(0x85EBCA6B) + z) * np.uint32(0xC2B2AE35) >> np.uint32(12)


@dataclass
class Landmarks:
    """Landmark words, prepared for comparing many words with all of them."""

    words: list[str]
    vectors: dict[str, np.ndarray] = field(init=False)
    peak: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.vectors = {}
        for j, word in enumerate(self.words):
            for s, weight in subsequences(word).items():
                self.vectors.setdefault(s, np.zeros(len(self.words), np.float32))[j] = weight
        points = code_points(self.vectors).reshape(-1, 3)
        self.peak = np.zeros(1 << 20, np.float32)
        np.maximum.at(self.peak, _cells(points[:, 0], points[:, 1], points[:, 2]), np.array([v.max() for v in self.vectors.values()], np.float32))

    def compare(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The places of the words close to a landmark, and their similarities to all landmarks.

        A long word is as close as its closest piece.
        """
        if max(map(len, words), default=0) <= LONGEST_WORD:
            return self._compare(words)
        parts, places, n_pieces = distinct_words([word_pieces(w) for w in words])
        close, similar = self._compare(parts)
        row = np.full(len(parts), -1)
        row[close] = np.arange(len(close))
        hits = np.flatnonzero(row[places] >= 0)
        if not len(hits):
            return np.empty(0, np.int64), np.empty((0, len(self.words)), np.float32)
        word = np.repeat(np.arange(len(words)), n_pieces)[hits]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        return word[first], np.maximum.reduceat(similar[row[places[hits]]], first, axis=0)

    def _compare(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``compare`` for words that are not long.

        No similarity can exceed the sum of a word's weights times the largest
        weights that any landmark gives its subsequences, so most words are set
        aside by one look-up per subsequence.
        """
        if not words or not self.words:
            return np.empty(0, np.int64), np.empty((0, len(self.words)), np.float32)
        marked = ["^" + w for w in words]
        points = code_points(marked).astype(np.uint32)
        lengths = np.fromiter(map(len, marked), np.int64, len(marked))
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        most, total = np.zeros(len(words)), np.full(len(words), 1e-9)
        for a, b, weight in _OFFSETS:
            n = max(0, len(points) - b)
            peaks = self.peak[_cells(points[:n], points[a : a + n], points[b:])]
            hits = np.flatnonzero((peaks > 0) & (word[:n] == word[len(word) - n :]))
            most += weight * np.bincount(word[hits], peaks[hits], len(words))
            total += weight * weight * np.maximum(lengths - b, 0)
        close = np.flatnonzero(most >= FLOOR * np.sqrt(total))
        similar = np.zeros((len(close), len(self.words)), np.float32)
        for i, place in enumerate(close):
            for s, weight in subsequences(words[place]).items():
                if s in self.vectors:
                    similar[i] += weight * self.vectors[s]
        similar[similar < FLOOR] = 0
        kept = similar.any(1)
        return close[kept], similar[kept]


@dataclass
class ToxicityModel:
    """Landmarks, the machine's weight for the similarity to each, its bias, and the scale that turns margins into scores."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    scale: float = 4.0


def spelled_words(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The distinct lower-case words of some texts, and the place, sentence and text of each occurrence.

    Characters other than letters inside a word are dropped, and three or more
    single letters in a row form one word.
    """
    runs, places, lengths = distinct_words([t.lower().split() if t else [] for t in texts])
    words = [only_letters(r) for r in runs]
    ends = np.fromiter((r[-1] in ".!?" for r in runs), bool, len(runs))[places]
    text = np.repeat(np.arange(len(texts)), lengths)
    sentence = np.cumsum(np.concatenate([[False], ends[:-1] | (np.diff(text) > 0)])) if len(text) else text
    single = np.fromiter((len(w) == 1 for w in words), bool, len(words))[places]
    spelling = np.where(single, text, -1)  # a row of single letters ends with its text
    edges = np.flatnonzero(np.diff(spelling, prepend=-2, append=-2))
    for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if stop - start >= 3 and single[start]:
            spelled = "".join(words[p] for p in places[start:stop])
            places[start] = len(words)
            words.append(spelled)
    return words, places, sentence, text


def suspicious_sentences(landmarks: Landmarks, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' sentences with a word close to a landmark: the text's place, and the greatest similarity to each landmark."""
    words, places, sentence, text = spelled_words(texts)
    close, similar = landmarks.compare(words)
    row = np.full(len(words), -1)
    row[close] = np.arange(len(close))
    hits = np.flatnonzero(row[places] >= 0)
    if not len(hits):
        return np.empty(0, np.int64), np.empty((0, len(landmarks.words)), np.float32)
    first = np.flatnonzero(np.diff(sentence[hits], prepend=-1))
    return text[hits][first], np.maximum.reduceat(similar[row[places[hits]]], first, axis=0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a task each word and each word beginning occurs."""
    toxic, other = Counter(), Counter()
    for batch in batches:
        for texts, labels in _labelled_blocks(batch):
            words, places, _, text = spelled_words(texts)
            fragments = [[*word_pieces(w), *(w[:n] for n in BEGINNINGS if n < len(w))] for w in words]
            words, parts, n_parts = distinct_words(fragments)
            starts = np.cumsum(n_parts) - n_parts
            repeats = n_parts[places]
            text = np.repeat(text, repeats)
            places = parts[np.repeat(starts[places] - (np.cumsum(repeats) - repeats), repeats) + np.arange(len(text))]
            seen = np.unique(text * len(words) + places)  # each once per text
            at, word = np.divmod(seen, max(1, len(words)))
            for counts, kept in ((toxic, np.array(labels)[at] == 1), (other, np.array(labels)[at] == 0)):
                times = np.bincount(word[kept], minlength=len(words))
                counts.update({words[w]: int(times[w]) for w in np.flatnonzero(times)})
    every = list(toxic | other)
    yield pa.RecordBatch.from_pydict(
        {"word": pa.array(every, pa.string()), "toxic": pa.array([toxic[w] for w in every], pa.int64()), "other": pa.array([other[w] for w in every], pa.int64())}
    )


def _labelled_blocks(batch: pa.RecordBatch) -> Iterator[tuple[list[str], list[int]]]:
    done = 0
    for texts in text_blocks(batch.column(0)):
        yield texts, batch.column(1).slice(done, len(texts)).to_pylist()
        done += len(texts)


def choose_landmarks(labelled: DataFrame, toxic_share: float) -> Landmarks:
    """Words and word beginnings that occur in far more toxic texts than chance explains, each unlike those chosen before it."""
    parts = labelled.mapInArrow(_count_words, "word string, toxic long, other long")
    counts = parts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    n = F.col("toxic") + F.col("other")
    excess = (F.col("toxic") - n * toxic_share) / F.sqrt(n * toxic_share * (1 - toxic_share))
    telling = counts.where((F.col("toxic") >= FEWEST_TOXIC) & (F.length("word") > 2)).withColumn("excess", excess).where(F.col("excess") >= LEAST_EXCESS)
    chosen: list[tuple[str, dict]] = []
    for row in telling.orderBy(F.desc("excess"), F.desc(F.length("word")), "word").limit(40 * LANDMARKS).collect():
        vector = subsequences(row["word"])
        if len(chosen) < LANDMARKS and vector and all(similarity(vector, v) < 0.75 for _, v in chosen):
            chosen.append((row["word"], vector))
    return Landmarks([w for w, _ in chosen])


def nystroem_map(landmarks: list[str]) -> np.ndarray:
    """The matrix that turns similarities to the landmarks into feature coordinates: the inverse root of their kernel matrix."""
    vectors = [subsequences(w) for w in landmarks]
    kernel = np.array([[similarity(a, b) for b in vectors] for a in vectors])
    values, axes = np.linalg.eigh(kernel)
    return axes @ np.diag(np.maximum(values, 1e-3) ** -0.5) @ axes.T


def train_machine(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 30) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, solved by Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1))])
    y = np.where(labels, 1.0, -1.0)
    ridge = np.diag([1.0] * features.shape[1] + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        inside = y * (x @ w) < 1
        scaled = x[inside] * penalty
        new = np.linalg.solve(ridge + x[inside].T @ scaled, scaled.T @ y[inside])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w[:-1], float(w[-1])


def fit(labelled: DataFrame, text: str = "text", toxic: str = "toxic", most_documents: int = 20_000) -> ToxicityModel:
    """Learn from rows with a text and a 0 or 1 label, or from about ``most_documents`` of them if there are more."""
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")).dropna()
    sample = sample_by_hash(rows, "text", most_documents)
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    landmarks = choose_landmarks(sample, share) if 0 < share < 1 else Landmarks([])
    m = len(landmarks.words)
    if not sizes.get(0) or not sizes.get(1) or not m:
        return ToxicityModel(landmarks, np.zeros(m), float(np.log(max(share, 1e-6) / max(1 - share, 1e-6))), 1.0)

    described = sample.select("toxic", describe(landmarks)("text").alias("sentences")).where(F.size("sentences") > 0).toPandas()
    sentences = [np.array([list(x) for x in doc]) for doc in described["sentences"]]
    toxic_documents = [x for x, label in zip(sentences, described["toxic"], strict=True) if label == 1]
    others = [x for x, label in zip(sentences, described["toxic"], strict=True) if label == 0]
    negative = np.vstack([*others, np.zeros((sizes[0] - len(others) + 1, m))])
    if not toxic_documents:
        return ToxicityModel(landmarks, np.zeros(m), -1.0)
    to_features = nystroem_map(landmarks.words)
    worst = [x[x.sum(1).argmax()] for x in toxic_documents]
    for _ in range(3):
        x = np.vstack([*worst, negative]) @ to_features
        weights, bias = train_machine(x, np.arange(len(x)) < len(worst))
        weights = to_features @ weights
        worst = [x[(x @ weights).argmax()] for x in toxic_documents]
    toxic_margins = np.array([max(0.0, (x @ weights).max()) for x in toxic_documents] + [0.0] * (sizes[1] - len(toxic_documents)))
    other_margins = np.array([max(0.0, (x @ weights).max()) for x in others] + [0.0] * (sizes[0] - len(others)))
    return ToxicityModel(landmarks, weights, -best_cut(toxic_margins, other_margins))


def best_cut(above: np.ndarray, below: np.ndarray) -> float:
    """The middle of the gap between values that best separates two samples, each counting as a whole; the widest gap if several do."""
    values = np.unique(np.concatenate([above, below]))
    if len(values) == 1:
        return float(values[0]) + 1.0
    lower, upper = values[:-1], values[1:]
    caught = 1 - np.searchsorted(np.sort(above), upper) / len(above)
    spared = np.searchsorted(np.sort(below), upper) / len(below)
    gain = np.round(caught + spared, 9)
    best = np.flatnonzero(gain == gain.max())
    widest = best[(upper - lower)[best].argmax()]
    return float(lower[widest] + upper[widest]) / 2


def describe(landmarks: Landmarks) -> Callable[[str], Column]:
    """A function from a text column to the distinct landmark similarities of its suspicious sentences."""

    @F.arrow_udf("array<array<float>>")
    def described(texts: pa.Array) -> pa.Array:
        rows: list[list[np.ndarray]] = []
        for block in text_blocks(texts):
            found: list[list[np.ndarray]] = [[] for _ in block]
            for at, similar in zip(*suspicious_sentences(landmarks, block), strict=True):
                found[at].append(similar)
            rows += [list(np.unique(f, axis=0)) if f else [] for f in found]
        return pa.array(rows, pa.list_(pa.list_(pa.float32())))

    return described


def score(model: ToxicityModel) -> Callable[[str], Column]:
    """A function from a text column to a struct of its score (0 to 1, at least 0.5 for toxic texts) and the number of suspicious sentences."""

    @F.arrow_udf("struct<score:double,suspicious:int>")
    def scored(texts: pa.Array) -> pa.Array:
        margins, counts = [], []
        for block in text_blocks(texts):
            margin = np.full(len(block), model.bias)
            at, similar = suspicious_sentences(model.landmarks, block)
            np.maximum.at(margin, at, similar @ model.weights + model.bias)  # a text without such a sentence has the bias only
            margins.append(margin)
            counts.append(np.bincount(at, minlength=len(block)).astype(np.int32))
        joined = np.concatenate([np.empty(0), *margins])
        return struct_array(score=1 / (1 + np.exp(-model.scale * joined)), suspicious=np.concatenate([np.empty(0, np.int32), *counts]))

    return scored
