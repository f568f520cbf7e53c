"""Near-duplicate documents by weighted MinHash signatures and multiset overlap.

A document is the multiset of its five-word shingles (lower-case words between
white space; a text of fewer words is one shingle). Two documents are linked
when the multisets' Jaccard similarity is at least 0.8, and the classes of the
result are the connected groups of links.

* **Signatures** are BagMinHash: each unit of a shingle's weight is a Poisson
  process of points that fall on random registers, and a register keeps its
  earliest point. Doubling intervals of weight share one process, so a shingle
  repeated w times costs log2(w) processes, and a document stops as soon as
  its registers are settled.
* **Candidates** share a band of five registers. In each group of candidates
  one document at a time is compared with all others: the one with the fewest
  copies found so far, and among equals the most central one. A few such
  comparisons connect most groups.
* **The rest** is found exactly. Documents of groups that are still not
  connected are paired if they share one of their rarest shingles. Two linked
  documents have so much in common that they must share one, while documents
  that merely share a template or a passage have rarer shingles of their own.
* **Verification** compares the whole multisets.

Equal texts are always one class, however short; they are reduced to one
document before any comparison. A null text is a class of its own. Rows that
repeat an id belong together. Rows without an id have no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from tallybayes.llm.texts import distinct_words, stored, struct_array, text_blocks

SHINGLE_WORDS = 5
BAND_REGISTERS = 5
BANDS = 24
REGISTERS = BANDS * BAND_REGISTERS

#: Characters whose shingles are hashed at once inside a task; each needs about a hundred bytes.
SHINGLED_CHARS = 250_000

#: How many documents of a group are compared with all others before the rest is paired by rare shingles. This only
#: saves work: what these comparisons leave open is found afterwards, whatever their number.
LEADERS = 2

#: Cells in which the occurrences of shingles are counted, to tell common shingles from rare ones.
CELLS = 1 << 18

_STEP, _MIX_A, _MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: well-spread 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def shingle_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct shingles: the document's place, the shingle's hash and how often it occurs."""
    words = [t.lower().split() if t else [] for t in texts]
    words = [w + [""] * (SHINGLE_WORDS - len(w)) if 0 < len(w) < SHINGLE_WORDS else w for w in words]
    distinct, places, lengths = distinct_words(words)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass")) for w in distinct), np.uint64, len(distinct))[places]
    document = np.repeat(np.arange(len(texts)), lengths)
    n = max(0, len(hashes) - SHINGLE_WORDS + 1)
    shingles = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        shingles = _mix(shingles * _STEP + hashes[i : i + n])
    whole = document[:n] == document[len(hashes) - n :]  # shingles may not run into the next document
    document, shingles = document[:n][whole], shingles[whole]
    order = np.lexsort((shingles, document))
    document, shingles = document[order], shingles[order]
    first = np.flatnonzero(np.diff(shingles, prepend=~shingles[:1]).astype(bool) | np.diff(document, prepend=-1).astype(bool))
    return document[first], shingles[first], np.diff(first, append=len(shingles))


def signatures(document: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_documents: int) -> np.ndarray:
    """Registers (documents x registers) holding the earliest point of the weighted shingles' processes."""
    registers = np.full(n_documents * REGISTERS, np.inf)
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1  # weights up to 1, 2, 4, 8, ... take 1, 2, 3, 4, ... intervals
    of = np.repeat(np.arange(len(weight)), levels)
    level = np.arange(len(of)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))  # intervals [0, 1), [1, 2), [2, 4), [4, 8), ...
    width = np.maximum(low, 1).astype(np.uint64)
    state = _mix(shingle[of] + level.astype(np.uint64) * _MIX_B)
    document, weight, time = document[of], weight[of], np.zeros(len(of))
    latest = np.full(n_documents, np.inf)
    step = 0
    while len(state):
        state = _mix(state + _STEP)
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / (width.astype(np.float64) * REGISTERS)
        alive = time < latest[document]
        state, time, document, low, width, weight = (a[alive] for a in (state, time, document, low, width, weight))
        falls = _mix(state ^ _MIX_A)
        inside = low + ((falls >> np.uint64(32)) % width).astype(np.int64) < weight  # the last interval may end beyond the weight
        at = document * REGISTERS + (falls & np.uint64(0xFFFFFFFF)).astype(np.int64) % REGISTERS
        np.minimum.at(registers, at[inside], time[inside])
        step += 1
        if step & (step - 1) == 0 or step % 16 == 0:
            latest = registers.reshape(-1, REGISTERS).max(1)
    return registers.reshape(-1, REGISTERS)


@F.arrow_udf(ArrayType(LongType()))
def band_keys(texts: pa.Array) -> pa.Array:
    """One key per band of registers; none for a text without words."""
    return pa.concat_arrays([_band_keys(b) for b in text_blocks(texts, SHINGLED_CHARS)] or [pa.array([], pa.list_(pa.int64()))])


def _band_keys(texts: list[str | None]) -> pa.Array:
    document, shingle, weight = shingle_counts(texts)
    registers = signatures(document, shingle, weight, len(texts)).astype(np.float32).view(np.uint32).astype(np.uint64)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
    for i in range(BAND_REGISTERS):
        keys = _mix(keys * _STEP + registers[:, i::BAND_REGISTERS])
    has_words = np.bincount(document, minlength=len(texts)) > 0
    offsets = np.concatenate([[0], np.cumsum(has_words * BANDS)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[has_words].ravel().view(np.int64)))


@F.arrow_udf(ArrayType(IntegerType()))
def shingle_set(texts: pa.Array) -> pa.Array:
    """The shingles as 32-bit hashes in which the second, third, ... occurrence of a shingle differs from the first."""
    return pa.concat_arrays([_shingle_set(b) for b in text_blocks(texts, SHINGLED_CHARS)] or [pa.array([], pa.list_(pa.int32()))])


def _shingle_set(texts: list[str | None]) -> pa.Array:
    document, shingle, weight = shingle_counts(texts)
    occurrence = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    tagged = _mix(np.repeat(shingle, weight) + occurrence.astype(np.uint64) * _STEP) >> np.uint64(32)
    sizes = np.bincount(document, weight, len(texts)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(tagged.astype(np.uint32).view(np.int32)))


def _cells(shingles: pa.Array) -> np.ndarray:
    return shingles.to_numpy(zero_copy_only=False).view(np.uint32) % np.uint32(CELLS)


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of a task fall into each cell."""
    times = np.zeros(CELLS, np.int64)
    for batch in batches:
        times += np.bincount(_cells(batch.column(0).flatten()), minlength=CELLS)
    seen = np.flatnonzero(times)
    yield pa.RecordBatch.from_pydict({"cell": pa.array(seen.astype(np.int32)), "n": pa.array(times[seen])})


def rarest_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """The shingles of each document of which it shares at least one with every document that is similar enough.

    All documents order their shingles alike, by how common they are. Of the
    shingles that two documents share, the first one has all others behind it
    in both, so it can't come late in either: ``behind`` counts the shingles
    from it to the document's end, and ``size`` all of them.
    """
    counted = sets.select("shingles").mapInArrow(_count_cells, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    times = np.zeros(CELLS, np.int64)
    times[counted["cell"]] = counted["n"]

    @F.arrow_udf("array<struct<shingle:int,behind:int>>")
    def rarest(shingles: pa.Array) -> pa.Array:
        sizes = shingles.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        values, document = shingles.flatten(), np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((values.to_numpy(zero_copy_only=False), times[_cells(values)], document))
        behind = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(order))
        kept = behind >= similarity * sizes[document] - 1e-6
        offsets = np.concatenate([[0], np.cumsum(np.bincount(document[kept], minlength=len(sizes)))]).astype(np.int32)
        return pa.ListArray.from_arrays(
            pa.array(offsets), struct_array(shingle=values.take(pa.array(order[kept])), behind=behind[kept].astype(np.int32))
        )

    return sets.select("id", F.size("shingles").alias("size"), F.explode(rarest("shingles")).alias("r")).select("id", "size", "r.*")


def pairs_by_rare_shingles(sets: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """All pairs (``a``, ``b``) of documents with different roots that may be similar enough; no such pair is missed."""
    entries = stored(rarest_shingles(sets, similarity).join(roots, "id"))
    sized = entries.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    mixed = sized.groupBy("shingle").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("n_roots")).where("n_roots > 1")
    one = entries.join(mixed, "shingle").where("root != main").drop("main", "n_roots")  # of the largest part no two need a comparison
    a, b = one.alias("a"), entries.alias("b")
    most_shared = F.least("a.behind", "b.behind")
    alike = most_shared * (1 + similarity) >= similarity * (F.col("a.size") + F.col("b.size")) - 1e-6
    joined = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.root") != F.col("b.root")) & alike)
    return joined.select(F.greatest("a.id", "b.id").alias("a"), F.least("a.id", "b.id").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id (``root``) reachable from each linked ``id``, for links (``a``, ``b``); other ids are left out.

    Every step points the neighbours of an id at the smallest of them, in turn
    for larger and for smaller neighbours, until nothing moves; the number of
    steps grows with the logarithm of the longest chain. No neighbourhood is
    ever gathered in one row.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        links = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a > b")
        smallest = links.groupBy("a").agg(F.min("b").alias("root"))
        near = links.join(smallest, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = stored(near.unionByName(smallest.select("a", F.col("root").alias("b"))).distinct())
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle multisets overlap enough."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"
    )
    n, m = F.size("x"), F.size("y")
    shared = F.size(F.array_intersect("x", "y"))
    alike = F.when(F.least(n, m) >= similarity * F.greatest(n, m), shared >= similarity * (n + m - shared))
    return both.where(alike).select("a", "b")


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """One row per document: its ``id`` column and ``class_id``, the smallest id among its exact and near copies."""
    rows = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    content = F.unhex(F.md5("text")).alias("content")
    prepared = stored(rows.where("text IS NOT NULL").select("id", content, band_keys("text").alias("bands")))
    copies = prepared.groupBy("content").agg(F.min("id").alias("first"))
    membership = prepared.select("id", "content").join(copies, "content").select("id", "first")
    distinct = prepared.join(copies.withColumnRenamed("first", "id"), ["id", "content"], "left_semi")
    entries = distinct.select("id", F.posexplode("bands").alias("band", "bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(entries.join(shared, "bucket"))
    central = members.groupBy("id").agg(F.sum("n").alias("neighbours"))
    texts = rows.select("id", content, "text").join(distinct.join(central, "id", "left_semi"), ["id", "content"]).dropDuplicates(["id", "content"])
    sets = stored(texts.select("id", shingle_set("text").alias("shingles")))
    groups = members.join(central, "id").select("bucket", "id", "neighbours", F.col("id").alias("root"), F.lit(1).cast("long").alias("linked"))
    roots = None
    for turn in range(LEADERS + 1):
        leaders = groups.groupBy("bucket").agg(
            F.min(F.struct("linked", -F.col("neighbours"), "id", "root")).alias("lead"), F.min("root").alias("low"), F.max("root").alias("high")
        )
        open_groups = leaders.where("low < high").select("bucket", F.col("lead.id").alias("lead"), F.col("lead.root").alias("lead_root"))
        last = turn == LEADERS
        if last:
            tested = stored(groups.join(open_groups, "bucket", "left_semi").select("id", "root").distinct())
        else:
            tested = stored(groups.join(open_groups, "bucket").where("id != lead"))
        if tested.isEmpty():
            break
        if last:
            pairs = pairs_by_rare_shingles(sets.join(tested, "id", "left_semi"), tested, similarity)
        else:
            pairs = tested.where("root != lead_root").select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct()
        found = stored(_verified(pairs, sets, similarity))
        if not found.isEmpty():
            known = found if roots is None else found.unionByName(roots.select(F.col("id").alias("a"), F.col("root").alias("b")))
            roots = connected_components(known)
        if not last:
            groups = tested.select("bucket", "id", "neighbours", "root", "linked")
            if roots is not None:
                sized = roots.join(roots.groupBy("root").agg(F.count("*").alias("linked")), "root")
                groups = groups.drop("root", "linked").join(sized, "id", "left").fillna({"linked": 1}).withColumn("root", F.coalesce("root", "id"))
    if roots is None:
        classes = membership.select("id", F.col("first").alias("class_id"))
    else:
        near = roots.select(F.col("id").alias("first"), "root")
        classes = membership.join(near, "first", "left").select("id", F.coalesce("root", "first").alias("class_id"))
    alone = rows.where("text IS NULL").select("id", F.col("id").alias("class_id"))
    return classes.unionByName(alone).select(F.col("id").alias(id), "class_id")
