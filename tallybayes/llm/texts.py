"""Helpers shared by the text operators: words, blocks of texts and Arrow results."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybayes.session import job_dir

#: A word: characters other than space, tab, LF, VT, FF and CR.
WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Characters handled at once inside a task; bounds the memory of the array steps.
BLOCK_CHARS = 1_000_000


def text_blocks(texts: pa.Array, most_chars: int = BLOCK_CHARS) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``most_chars`` characters (a longer text is a list of its own)."""
    block: list[str | None] = []
    size = 0
    for text in texts.to_pylist():
        if block and size + len(text or "") > most_chars:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text or "")
    if block:
        yield block


def distinct_words(documents: list[list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of some documents, each word's place among them, and the number of words per document."""
    places: defaultdict[str, int] = defaultdict()
    places.default_factory = places.__len__  # a new word gets the next place
    lengths = np.fromiter(map(len, documents), np.int64, len(documents))
    words = np.fromiter(map(places.__getitem__, chain.from_iterable(documents)), np.int64, int(lengths.sum()))
    places.default_factory = None  # it refers back to the table, which would otherwise stay in memory with all its words
    return list(places), words, lengths


def code_points(texts: Iterable[str]) -> np.ndarray:
    """The code points of all texts, one after another."""
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


def struct_array(**columns) -> pa.StructArray:
    """Equally long arrays as the fields of one Arrow struct column."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()]
    return pa.StructArray.from_arrays(arrays, names=list(columns))


def stored(rows: DataFrame) -> DataFrame:
    """The rows written to and read from a new table in the shared work folder, which cuts their lineage.

    Unlike a checkpoint this computes them once, compresses them, and lets later steps read single columns.
    """
    path = job_dir(rows.sparkSession, "steps", uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def sample_by_hash(rows: DataFrame, column: str, most: int) -> DataFrame:
    """All rows if there are at most ``most``, else about ``most`` of them, chosen by a hash of ``column``.

    The choice does not depend on how the rows are partitioned, so a rerun or
    a retried task sees the same sample.
    """
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit(71), column), F.lit(1_000_000)) < int(share * 1_000_000))


def crc_fold(column: str, folds: int) -> Column:
    """A fixed fold from 0 to ``folds`` - 1: the CRC-32 of the column as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string")) % folds
