"""Packing token sequences of documents into training windows of a fixed length.

A document longer than a window gives full windows and a last piece. The last
pieces are classed by length; all combinations of up to three classes that
fill a window are enumerated, and non-negative least squares finds how often
to repeat each combination so that together they use up the pieces. The
counts are rounded, and what is left over is packed greedily: the longest
piece first, then the longest one that still fits, and a cut where none does.

Every task packs its own rows in blocks of bounded size and carries at most
one unfinished window from block to block. Nothing is shuffled, and a retried
task gives the same sequences. A gap of fewer than ``SMALLEST_CUT`` tokens
stays (the trainer pads it); the last tokens of a task become sequences whose
lengths are powers of two, which need no padding.

A null or empty text is a document of only its end token. A null id is
carried through. Repeated rows are packed like any others.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallybayes.llm.texts import text_blocks

#: White space and the characters up to the next white space, or a word apart from the sentence mark behind it, so that
#: fewer chunks differ. The tokenizer never joins characters across such a start.
CHUNK = re.compile(r"\s*[A-Za-zÀ-ÖØ-öø-ɏ]++(?![^\s.,;:!?])|\s*\S+|\s+")
#: White space to Python but not to the tokenizer. Texts with one, or with an added token, are tokenized whole.
SEPARATORS = "\x1c\x1d\x1e\x1f"

END_TOKEN = 0
TOKEN_BYTES = 4
#: Chunks tokenized in one call; a call for each takes twice the time.
JOINED_CHUNKS = 200
LENGTH_CLASSES = 64
SMALLEST_CUT = 8
#: Characters tokenized and packed at once; each task needs about a hundred times as many bytes.
PACKED_CHARS = 1_000_000

PIECE = "start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


class TokenBytes:
    """The ids of texts as little-endian 32-bit numbers; each chunk of text is tokenized once and then remembered.

    Chunks are forgotten when they hold more than ``most`` characters together.
    """

    def __init__(self, tokenizer_json: str, most: int = 6_000_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.uncut = [*SEPARATORS, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        vocabulary = self.tokenizer.get_vocab()
        self.token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))  # a byte-level vocabulary has a character for each byte
        self.known: dict[str, bytes] = {}
        self.most, self.characters = most, 0

    def documents(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text and the end token."""
        if self.characters > self.most:
            self.forget()
        whole = {t for t in texts if t and any(x in t for x in self.uncut)}
        chunks = [[t] if t in whole else CHUNK.findall(t or "") for t in texts]
        new = [c for c in set().union(*chunks) if c not in self.known]
        alone = {c for c in new if not c[0].isspace() or c[-1].isspace()} | whole  # these may merge with a neighbour
        self._learn([c for c in new if c not in alone], JOINED_CHUNKS)
        self._learn(list(alone), 1)
        self.characters += sum(map(len, new))
        end = END_TOKEN.to_bytes(TOKEN_BYTES, "little")
        return [b"".join(map(self.known.__getitem__, c)) + end for c in chunks]

    def forget(self) -> None:
        """Free the memory of all known chunks."""
        self.known, self.characters = {}, 0

    def _learn(self, chunks: list[str], joined: int) -> None:
        """Tokenize chunks, ``joined`` of them at once, and tell their ids apart by the tokens' lengths in bytes."""
        groups = ["".join(chunks[i : i + joined]) for i in range(0, len(chunks), joined)]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)]
        if joined == 1:
            self.known.update(zip(chunks, (np.array(ids, "<u4").tobytes() for ids in encoded), strict=True))
            return
        ids = np.fromiter(chain.from_iterable(encoded), "<u4", sum(map(len, encoded)))
        token_ends = np.cumsum(self.token_lengths[ids])
        chunk_ends = np.cumsum(np.fromiter((len(c) if c.isascii() else len(c.encode()) for c in chunks), np.int64, len(chunks)))
        ends = np.searchsorted(token_ends, chunk_ends, "right")
        if not np.array_equal(token_ends[ends - 1], chunk_ends):  # not a byte-level vocabulary
            self._learn(chunks, 1)
            return
        data, at = ids.tobytes(), [0, *(ends * TOKEN_BYTES).tolist()]
        self.known.update(zip(chunks, map(data.__getitem__, map(slice, at, at[1:])), strict=False))


@lru_cache(maxsize=2)
def token_bytes(tokenizer_json: str) -> TokenBytes:
    """One cache per worker process and tokenizer. Spark already runs a task per core, so the tokenizer starts no threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenBytes(tokenizer_json)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    products, target = a.T @ a, a.T @ b
    for _ in range(3 * a.shape[1]):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        if used.all() or gain.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        used[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[used] = np.linalg.solve(products[np.ix_(used, used)], target[used])  # a column with a gain is independent of those in use
            if trial[used].min() > 0:
                x = trial
                break
            falling = used & (trial <= 0)
            step = (x[falling] / np.maximum(x[falling] - trial[falling], 1e-300)).min()
            x = x + step * (trial - x)
            used &= x > 1e-12
            x[~used] = 0
            if not used.any():
                break
    return x


@lru_cache(maxsize=1)
def _combinations() -> tuple[list[tuple[int, ...]], np.ndarray]:
    """All sets of two or three length classes that fill a window, and how often each uses each class."""
    every = [c for n in (2, 3) for c in combinations_with_replacement(range(1, LENGTH_CLASSES), n) if sum(c) == LENGTH_CLASSES]
    uses = np.zeros((LENGTH_CLASSES + 1, len(every)))
    for i, classes in enumerate(every):
        np.add.at(uses[:, i], list(classes), 1)
    return every, uses


def plan_sequences(pieces: list[tuple], window: int) -> Iterator[list[tuple]]:
    """Pieces (length, document, start), none longer than the window, as sequences of pieces; some pieces are cut.

    Only the last sequence can be far from full.
    """
    by_class = defaultdict(list)
    spare = []
    for piece in sorted(pieces):
        cls = -(-piece[0] * LENGTH_CLASSES // window)
        (spare if cls == LENGTH_CLASSES else by_class[cls]).append(piece)
    every, uses = _combinations()
    histogram = np.zeros(LENGTH_CLASSES + 1)
    for cls, members in by_class.items():
        histogram[cls] = len(members)
    begun = []
    repeats = non_negative_least_squares(uses, histogram) if by_class else np.zeros(len(every))
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] < 0.5:
            break
        for _ in range(round(repeats[i])):
            if any(len(by_class[c]) < every[i].count(c) for c in every[i]):
                break
            begun.append([by_class[c].pop() for c in every[i]])
    for members in by_class.values():
        spare.extend(members)
    spare.sort()
    while begun or spare:
        sequence = begun.pop() if begun else [spare.pop()]
        gap = window - sum(p[0] for p in sequence)
        while gap and spare:
            fits = bisect_right(spare, (gap, np.inf))
            if fits:
                piece = spare.pop(fits - 1)
            elif gap >= SMALLEST_CUT:
                length, document, start = spare.pop()
                piece = (gap, document, start)
                insort(spare, (length - gap, document, start + gap))
            else:
                break
            sequence.append(piece)
            gap -= piece[0]
        yield sequence


def _binary_lengths(sequence: list[tuple]) -> Iterator[list[tuple]]:
    """A sequence cut into sequences whose lengths are powers of two."""
    left = sum(p[0] for p in sequence)
    pieces = sequence[::-1]
    while left:
        size = room = 1 << (left.bit_length() - 1)
        part = []
        while room:
            length, document, start = pieces.pop()
            part.append((min(length, room), document, start))
            if length > room:
                pieces.append((length - room, document, start + room))
            room -= part[-1][0]
        left -= size
        yield part


def pack(documents: DataFrame, tokenizer: str | None = None, id: str = "doc_id", text: str = "text", window: int = 1024) -> DataFrame:
    """One row per piece of a document: its id, place in the document, tokens and place in a sequence.

    ``tokenizer`` is the path of a tokenizer file, by default
    ``$TOKENIZER_DIR/byte_bpe_50k.json``; only the calling process reads it.
    ``tokens`` holds the ids as little-endian 32-bit numbers. Sequence ids are
    unique but not consecutive.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(tokenizer_json)
        next_id = TaskContext.get().partitionId() << 40
        carried: list[tuple] = []  # of the unfinished sequence: id, all tokens, start, length
        ids: list = []
        contents: list[bytes] = []

        def rows(sequences: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal next_id
            out = [
                (ids[d], start, length, contents[d][start * TOKEN_BYTES : (start + length) * TOKEN_BYTES], len(contents[d]) // TOKEN_BYTES, next_id + i, offset)
                for i, sequence in enumerate(sequences)
                for offset, (length, d, start) in zip(np.cumsum([0] + [p[0] for p in sequence]).tolist(), sequence, strict=False)
            ]
            next_id += len(sequences)
            types = [ids_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = [id, "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=names)

        for batch in batches:
            ids_type, done = batch.column(0).type, 0
            for texts in text_blocks(batch.column(1), PACKED_CHARS):
                ids = [c[0] for c in carried] + batch.column(0).slice(done, len(texts)).to_pylist()
                done += len(texts)
                contents = [c[1] for c in carried] + tokens.documents(texts)
                pieces = [(length, d, start) for d, (_, _, start, length) in enumerate(carried)]
                for d in range(len(carried), len(contents)):
                    n = len(contents[d]) // TOKEN_BYTES
                    pieces += [(min(window, n - start), d, start) for start in range(0, n, window)]
                sequences = list(plan_sequences(pieces, window))
                last = sequences.pop()
                carried = [(ids[d], contents[d], start, length) for length, d, start in last]
                if sequences:
                    yield rows(sequences)
        if carried:
            ids, contents = [c[0] for c in carried], [c[1] for c in carried]
            yield rows(list(_binary_lengths([(length, d, start) for d, (_, _, start, length) in enumerate(carried)])))
        tokens.forget()  # the worker process lives on and may do other work next

    rows_in = documents.select(F.col(id), F.col(text))
    return rows_in.mapInArrow(packed, f"`{id}` {rows_in.schema[id].dataType.simpleString()}, {PIECE}")
