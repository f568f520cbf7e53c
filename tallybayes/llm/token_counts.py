"""Token counts of whole texts by a byte-pair tokenizer compiled into finite-state transducers.

Two deterministic machines replace the tokenizer:

* ``PIECES`` reads characters by class and marks where the tokenizer's pieces
  (words, numbers, runs of signs, white space) begin. It has few states, so what
  a chunk of text does is one map from states to states. Chunks are read side by
  side; a prefix scan composes their maps and gives the state at every chunk's start.
* ``ByteTransducer`` reads the bytes of a piece. Each transition carries the tokens
  it adds to the count, which may be none or fewer. A state is what later bytes can
  still change: the bytes that may begin a longer token, and the last token at each
  of their places. States and transitions are made when a text first needs them.

The counts equal those of the ``tokenizers`` library without added begin or end
tokens. Strings of its added tokens inside a text count as one token each.

A null or empty text has 0 tokens. Memory is bounded by the longest single text.
Repeated rows are counted alike, one result per row.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallybayes.llm.texts import code_points, text_blocks

#: Characters counted at once inside a task.
COUNTED_CHARS = 1_000_000
#: Characters that one chunk of the scan holds.
CHUNK = 128
#: Transitions and characters of known pieces after which a machine forgets what it has learned.
MOST_TRANSITIONS = 1_000_000
MOST_KNOWN = 6_000_000

#: Classes of characters. The contractions 's 't 'm 'd 're 've 'll are pieces of their own, hence the single letters.
SIGN, QUOTE, SPACE, WHITE, NUMBER, LETTER, LETTER_STMD, LETTER_RV, LETTER_L, LETTER_E, END = range(11)
UNKNOWN = 255
CLASS_OF = {"'": QUOTE, " ": SPACE, "l": LETTER_L, "e": LETTER_E} | dict.fromkeys("stmd", LETTER_STMD) | dict.fromkeys("rv", LETTER_RV)

#: States: a new piece must begin; inside letters, numbers or signs; after one space or other white space that began
#: a piece; after more white space that ends in a space or not; after a quote that began a piece, alone or with a letter.
NEW, LETTERS, NUMBERS, SIGNS, ONE_SPACE, ONE_WHITE, TO_SPACE, TO_WHITE, QUOTED, QUOTED_RV, QUOTED_L = range(11)


def piece_step(state: int, read: int) -> tuple[int, bool, bool]:
    """The next state, and whether a piece begins at the character read and at the one before it."""
    letter, white = LETTER <= read <= LETTER_E, read in (SPACE, WHITE)
    begun = LETTERS if letter else {SIGN: SIGNS, QUOTE: QUOTED, SPACE: ONE_SPACE, WHITE: ONE_WHITE, NUMBER: NUMBERS, END: NEW}[read]
    joined = SIGNS if read == QUOTE else begun  # after a space a quote begins no contraction
    if (state, read) in ((QUOTED, LETTER_STMD), (QUOTED_RV, LETTER_E), (QUOTED_L, LETTER_L)):
        return NEW, False, False
    if state == QUOTED and read in (LETTER_RV, LETTER_L):
        return (QUOTED_RV if read == LETTER_RV else QUOTED_L), False, False
    if state in (QUOTED_RV, QUOTED_L):  # no contraction: the letter before began a word
        return (LETTERS, False, True) if letter else (begun, True, True)
    if (state == LETTERS and letter) or (state == NUMBERS and read == NUMBER):
        return state, False, False
    if state in (SIGNS, QUOTED) and read in (SIGN, QUOTE):
        return SIGNS, False, False
    if state in (ONE_SPACE, ONE_WHITE, TO_SPACE, TO_WHITE) and white:
        return (TO_SPACE if read == SPACE else TO_WHITE), False, False
    if state == ONE_SPACE and read != END:
        return joined, False, False
    if state == TO_SPACE and read != END:  # the last space goes with what follows
        return joined, False, True
    return begun, True, state == TO_WHITE and read != END


class PieceMachine:
    """``piece_step`` as tables, together with every state map that texts can have and their products."""

    def __init__(self) -> None:
        states, classes = range(NEW, QUOTED_L + 1), range(SIGN, END + 1)
        steps = [[piece_step(s, c) for c in classes] for s in states]
        self.n_classes = len(classes)
        self.following = np.array([[x[0] for x in row] for row in steps], np.uint8).ravel()
        self.begins = np.array([[x[1] + 2 * x[2] for x in row] for row in steps], np.uint8).ravel()
        letters = [tuple(steps[s][c][0] for s in states) for c in classes]
        maps = {m: i for i, m in enumerate(dict.fromkeys(letters))}
        every = list(maps)
        for m in every:  # grows until the products give nothing new
            for letter in letters:
                product = tuple(letter[s] for s in m)
                if product not in maps:
                    maps[product] = len(every)
                    every.append(product)
        self.map_of = np.array([maps[m] for m in letters], np.int32)
        self.product = np.array([[maps[tuple(b[s] for s in a)] for b in every] for a in every], np.int32)
        self.from_new = np.array([m[NEW] for m in every], np.uint8)

    def piece_starts(self, classes: np.ndarray) -> np.ndarray:
        """Where pieces begin in a text given by the classes of its characters."""
        n_chunks = max(1, -(-len(classes) // CHUNK))
        padded = np.full(n_chunks * CHUNK, END, np.uint8)
        padded[: len(classes)] = classes
        columns = np.ascontiguousarray(padded.reshape(n_chunks, CHUNK).T)
        maps = self.map_of[columns[0]]
        for column in columns[1:]:
            maps = self.product[maps, self.map_of[column]]
        reach = 1
        while reach < n_chunks:  # afterwards each map covers all chunks up to its own
            maps = np.concatenate([maps[:reach], self.product[maps[:-reach], maps[reach:]]])
            reach *= 2
        state = np.concatenate([[NEW], self.from_new[maps[:-1]]]).astype(np.int32)
        marks = np.empty_like(columns)
        for i, column in enumerate(columns):
            step = state * self.n_classes + column
            marks[i], state = self.begins[step], self.following[step].astype(np.int32)
        marks = marks.T.ravel()[: len(classes)]
        return np.flatnonzero((marks & 1).astype(bool) | np.append(marks[1:] & 2, 0).astype(bool))


@lru_cache(maxsize=1)
def pieces() -> PieceMachine:
    return PieceMachine()


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, the rest those from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTransducer:
    """Counts the tokens of pieces byte by byte, making states when they are first reached."""

    def __init__(self, vocabulary: list[str], merges: list[tuple[str, str]]):
        byte = byte_of_character()
        spelled = lambda token: bytes(byte[c] for c in token)
        self.tokens = {spelled(t) for t in vocabulary}
        self.beginnings = {t[:n] for t in self.tokens for n in range(len(t))}
        self.rank = {(spelled(a), spelled(b)): i for i, (a, b) in enumerate(merges)}
        self.adjacent: dict[tuple[bytes, bytes], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.step: dict[int, tuple[int, int]] = {}
        self.states: list[tuple] = []
        self.number: dict[tuple, int] = {}
        self._state((b"", (b"",), (0,)))

    def _state(self, state: tuple) -> int:
        if state not in self.number:
            self.number[state] = len(self.states)
            self.states.append(state)
        return self.number[state]

    def merged(self, text: bytes) -> list[bytes]:
        """The tokens of a short text, by merging its best pair again and again."""
        parts, no_merge = [text[i : i + 1] for i in range(len(text))], len(self.rank)
        while len(parts) > 1:
            ranks = [self.rank.get(pair, no_merge) for pair in zip(parts, parts[1:], strict=False)]
            best = min(ranks)
            if best == no_merge:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, token: bytes, following: bytes) -> bool:
        """Whether two tokens can stand side by side. A row of tokens is a text's tokenization exactly if all its neighbours can."""
        pair = (token, following)
        if pair not in self.adjacent:
            if len(self.adjacent) > MOST_TRANSITIONS:
                self.adjacent.clear()
            self.adjacent[pair] = self.merged(token + following) == [token, following]
        return self.adjacent[pair]

    def _compile(self, state: tuple, byte: int) -> tuple[tuple, int]:
        """The state after one more byte, and the change of the count.

        A state holds the bytes that may begin a longer token, and for every
        place from their start to their end the last token before it and the
        count there, relative to the count at the end.
        """
        open_bytes, last, counts = state
        open_bytes += bytes([byte])
        for i in range(len(last)):
            token = open_bytes[i:]
            if token in self.tokens and (not last[i] or self.may_follow(last[i], token)):
                break
        change = counts[i] + 1
        last, counts = (*last, token), (*(c - change for c in counts), 0)
        start = next(i for i in range(len(open_bytes) + 1) if open_bytes[i:] in self.beginnings)
        return (open_bytes[start:], last[start:], counts[start:]), change

    def count(self, piece: bytes) -> int:
        """The number of tokens of a whole piece."""
        at = total = 0
        step = self.step
        for byte in piece:
            found = step.get(at << 8 | byte)
            if found is None:
                state, change = self._compile(self.states[at], byte)
                if len(step) >= MOST_TRANSITIONS:
                    self._forget()
                    step = self.step
                    found = self._state(state), change
                else:
                    found = step[at << 8 | byte] = self._state(state), change
            at = found[0]
            total += found[1]
        return total


class TokenCounter:
    """Counts tokens as the tokenizer of a file does."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        model, cut = settings["model"], settings["pre_tokenizer"] or {}
        special = [t for t in settings["added_tokens"] if t["single_word"] or t["lstrip"] or t["rstrip"]]
        if model["type"] != "BPE" or settings["normalizer"] or special or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"] or model.get("ignore_merges"):
            raise ValueError("only byte-level BPE tokenizers without a normalizer can be compiled")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        added = sorted((t["content"] for t in settings["added_tokens"]), key=len, reverse=True)
        self.transducer = ByteTransducer([t for t in model["vocab"] if t not in added], merges)
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.split = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self.classes = np.full(0x110000, UNKNOWN, np.uint8)
        for character, read in CLASS_OF.items():
            self.classes[ord(character)] = read
        self.known: dict[str, int] = {}
        self.characters = 0

    def character_classes(self, text: str) -> np.ndarray:
        """The class of every character. The tokenizer itself says what it takes for a letter, number or white space."""
        points = code_points([text])
        read = self.classes[points]
        new = np.unique(points[read == UNKNOWN]).tolist()
        if new:
            starts = {start for _, (start, _) in self.split("".join(f"a{chr(c)}1{chr(c)}!" for c in new))}
            for i, c in enumerate(new):
                begins = [5 * i + n in starts for n in range(5)]
                self.classes[c] = LETTER if not begins[1] else NUMBER if not begins[2] else WHITE if begins[4] else SIGN
            read = self.classes[points]
        return read

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text."""
        if not texts:
            return np.empty(0, np.int64)
        parts = [self.added.split(t or "") for t in texts]
        n_parts = np.fromiter(map(len, parts), np.int64, len(parts))
        joined = "\n".join(p for ps in parts for p in ps) + "\n"
        ends = np.cumsum(np.fromiter((len(p) + 1 for ps in parts for p in ps), np.int64, int(n_parts.sum()))) - 1
        classes = self.character_classes(joined)
        classes[ends] = END
        starts = pieces().piece_starts(classes)
        if self.characters > MOST_KNOWN:
            self.known, self.characters = {}, 0
        known = self.known
        bounds = starts.tolist()
        found = [joined[a:b] for a, b in zip(bounds, [*bounds[1:], len(joined)], strict=True)]
        for piece in set(found) - known.keys():
            known[piece] = self.transducer.count(piece.encode())
            self.characters += len(piece)
        counts = np.fromiter(map(known.__getitem__, found), np.int64, len(found))
        counts[classes[starts] == END] = 0
        text = np.repeat(np.arange(len(texts)), n_parts)[np.searchsorted(ends, starts)]
        return np.bincount(text, counts, len(texts)).astype(np.int64) + n_parts - 1


@lru_cache(maxsize=2)
def token_counter(tokenizer_json: str) -> TokenCounter:
    """One counter per worker process and tokenizer, so that later tasks find its machines compiled."""
    return TokenCounter(tokenizer_json)


def count_tokens(tokenizer: str | None = None) -> Callable[[str], Column]:
    """A function from a text column to its number of tokens.

    ``tokenizer`` is the path of a tokenizer file, by default
    ``$TOKENIZER_DIR/byte_bpe_50k.json``; only the calling process reads it.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        counter = token_counter(tokenizer_json)
        return pa.array(np.concatenate([np.empty(0, np.int64), *(counter.count(b) for b in text_blocks(texts, COUNTED_CHARS))]))

    return counted
