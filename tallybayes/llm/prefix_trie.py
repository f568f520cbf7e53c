"""The tree of shared beginnings of conversations, built from double-array tries.

Conversations that begin with the same turns share a path from the root. Equal
conversations are joined first, so a very common one counts as a single path.
The distinct paths are sorted and cut into shards of neighbouring paths. Each
shard numbers its distinct turns densely and packs its paths into a trie of two
arrays: turn ``t`` leads from node ``s`` to ``BASE[s] + t``, and ``CHECK`` of that
place holds ``s``. Walking the trie gives every node's figures.

A shard knows how many turns its first and last path share with the paths just
outside it. Only these nodes lie in several shards; each shard counts what it
adds to them, and these parts are merged afterwards. All other nodes are final.

Turns are ordered by number, null first, then by a hash of role and text. A null
role or text counts as empty. Repeated rows are repeated turns. Rows without a
conversation id are left out. An empty table has no nodes, not even a root. A
task holds the turn hashes (16 bytes a turn) of one conversation at a time, never
its texts, so long texts cost nothing. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybayes.llm.texts import stored
from tallybayes.session import cut_lineage

KEY_BYTES = 16
#: Turns by which paths are dealt to tasks; paths that agree in all of them stay together.
DEALT_TURNS = 64
#: Conversation ids joined to one text at a time, by range of the id.
ID_RANGE = 4096
#: Free places looked through at a time when siblings are put into the trie.
SEARCHED = 256

NOTHING = hashlib.sha256(b"").hexdigest()

PATH = "path binary, sizes array<int>, n_convs long, conv_id long, ends_sha256 string"
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, node string, parent string"
)


class DoubleArrayTrie:
    """Paths of turn numbers packed into the arrays ``base`` and ``check``; the root is place 0.

    ``levels`` lists the places of the nodes by depth, without the root, and
    ``ends`` the place where each path ends.
    """

    def __init__(self, turns: np.ndarray, lengths: np.ndarray):
        self.base, self.check = np.zeros(1, np.int64), np.full(1, -1)
        self.used = np.ones(1, bool)
        self.low = 0
        self.levels: list[np.ndarray] = []
        self.ends = np.zeros(len(lengths), np.int64)
        width = int(turns.max()) + 1 if len(turns) else 1
        order = np.argsort(-lengths, kind="stable")
        starts, falling = (np.cumsum(lengths) - lengths)[order], -lengths[order]
        at = np.zeros(len(lengths), np.int64)
        for depth in range(int(-falling[0]) if len(lengths) else 0):
            n = int(np.searchsorted(falling, -depth, "left"))  # paths longer than this depth, all others have ended
            turn = turns[starts[:n] + depth]
            parents, children = np.divmod(np.unique(at[:n] * width + turn), width)
            self._add(parents, children)
            self.levels.append(self.base[parents] + children)
            at[:n] = self.base[at[:n]] + turn
        self.ends[order] = at

    def _reserve(self, size: int) -> None:
        if size > len(self.used):
            more = max(size, 2 * len(self.used)) - len(self.used)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1)])
            self.used = np.concatenate([self.used, np.zeros(more, bool)])

    def _add(self, parents: np.ndarray, children: np.ndarray) -> None:
        """Put the children of some nodes, sorted by parent, into free places."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        counts = np.diff(first, append=len(parents))
        for start, n in zip(first[counts > 1].tolist(), counts[counts > 1].tolist(), strict=True):
            self._take(parents[start : start + 1], self._fitting_place(children[start : start + n]), children[start : start + n])
        alone = first[counts == 1]
        at, n = self.low, 2 * len(alone) + SEARCHED
        while len(alone):
            self._reserve(at + n)
            free = at + np.flatnonzero(~self.used[at : at + n])[: len(alone)]
            self._take(parents[alone[: len(free)]], free, children[alone[: len(free)]])
            alone, at = alone[len(free) :], at + n
        while self.low + SEARCHED < len(self.used) and self.used[self.low : self.low + SEARCHED].mean() > 0.95:
            self.low += SEARCHED

    def _fitting_place(self, siblings: np.ndarray) -> np.ndarray:
        """Free places for all siblings at their distances from each other."""
        apart, at = siblings - siblings[0], self.low
        while True:
            self._reserve(at + SEARCHED + int(apart[-1]) + 1)
            free = at + np.flatnonzero(~self.used[at : at + SEARCHED])
            fits = free[~self.used[free[:, None] + apart].any(1)]
            if len(fits):
                return fits[0] + apart
            at += SEARCHED

    def _take(self, parents: np.ndarray, places: np.ndarray, children: np.ndarray) -> None:
        self.used[places] = True
        self.check[places] = parents
        self.base[parents] = (places - children)[: len(parents)]

    def walk(self, turns: np.ndarray) -> list[int]:
        """The places on a path, from the root; it stops where the trie does not go on."""
        places = [0]
        for turn in turns.tolist():
            place = int(self.base[places[-1]]) + turn
            if not 0 <= place < len(self.check) or self.check[place] != places[-1]:
                break
            places.append(place)
        return places


def dense_turns(keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Numbers from 0 for the distinct keys, in the order in which a walk by depth meets them, so that siblings lie close."""
    depth = np.arange(len(keys)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    by_depth = np.argsort(depth, kind="stable")
    _, first, place = np.unique(keys[by_depth], return_index=True, return_inverse=True)
    number = np.empty(len(first), np.int64)
    number[np.argsort(first)] = np.arange(len(first))
    turns = np.empty(len(keys), np.int64)
    turns[by_depth] = number[place.ravel()]
    return turns


def _prefix_names(path: bytes, most: int) -> list[str]:
    """A name for every beginning of a path of up to ``most`` turns."""
    digest, names = hashlib.md5(), []
    for depth in range(most + 1):
        names.append(digest.hexdigest())
        digest.update(path[depth * KEY_BYTES : (depth + 1) * KEY_BYTES])
    return names


def shared_turns(one: bytes | None, other: bytes | None) -> int:
    """How many first turns two paths have in common; -1 if one is missing."""
    return -1 if one is None or other is None else len(commonprefix([one, other])) // KEY_BYTES


def describe_shard(paths: pa.RecordBatch, before: int, after: int) -> pa.RecordBatch:
    """The nodes of neighbouring paths; ``before`` and ``after`` are the turns shared with the paths next to them.

    Nodes that other shards hold too have a ``node`` name, and their figures
    are this shard's part. Nodes below such a node have its name as ``parent``.
    """
    raw, sizes = paths.column(0).to_pylist(), paths.column(1).flatten().to_numpy()
    lengths = np.fromiter((len(p) // KEY_BYTES for p in raw), np.int64, len(raw))
    turns = dense_turns(np.frombuffer(b"".join(raw), f"V{KEY_BYTES}"), lengths)
    trie = DoubleArrayTrie(turns, lengths)
    size = len(trie.check)

    nodes = np.concatenate([[0], *trie.levels]).astype(np.int64)
    depth = np.repeat(np.arange(len(trie.levels) + 1), [1, *map(len, trie.levels)])
    on_first = trie.walk(turns[: lengths[0]])[: before + 1]
    on_last = trie.walk(turns[len(turns) - lengths[-1] :])[: after + 1]
    names = dict(zip(on_first, _prefix_names(raw[0], before), strict=True)) | dict(zip(on_last, _prefix_names(raw[-1], after), strict=True))

    n_convs, first = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    text_bytes, children, leaves = np.zeros(size, np.int64), np.zeros(size, np.int64), np.ones(size, np.int64)
    n_convs[trie.ends], first[trie.ends] = paths.column(2).to_numpy(), paths.column(3).to_numpy()
    _fill_sizes(trie, turns, lengths, sizes, text_bytes)
    new = np.ones(size, np.int64)
    new[on_first] = 0  # an earlier shard counts these as its own
    leaves[trie.check[nodes[1:]]] = 0
    leaves[on_last] = 0  # a later shard continues these
    for places in reversed(trie.levels):
        above = trie.check[places]
        np.add.at(n_convs, above, n_convs[places])
        np.minimum.at(first, above, first[places])
        np.add.at(children, above, new[places])
    saved = (n_convs - new) * text_bytes
    for places in reversed(trie.levels):
        np.add.at(leaves, trie.check[places], leaves[places])
        np.add.at(saved, trie.check[places], saved[places])

    ends = np.full(size, None, object)
    ends[trie.ends] = paths.column(4).to_pylist()
    name = np.full(size + 1, None, object)
    for place, text in names.items():
        name[place] = text
    parent = trie.check[nodes]  # -1 for the root, which reads the spare last entry of ``name``
    inside = (parent >= 0) & np.equal(name[parent], None)
    return pa.RecordBatch.from_pydict(
        {
            "conv_id": first[nodes],
            "depth": depth,
            "parent_conv_id": pa.array(first[parent], mask=~inside),
            "n_convs": n_convs[nodes],
            "n_children": children[nodes],
            "n_leaves": leaves[nodes],
            "saved_tokens": saved[nodes],
            "ends_sha256": pa.array(ends[nodes], pa.string()),
            "node": pa.array(name[nodes], pa.string()),
            "parent": pa.array(name[parent], pa.string()),
        }
    )


def _fill_sizes(trie: DoubleArrayTrie, turns: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, text_bytes: np.ndarray) -> None:
    """Give every node the size of its turn's text, which depends on the turn alone."""
    by_turn = np.zeros(int(turns.max()) + 1 if len(turns) else 1, np.int64)
    by_turn[turns] = sizes
    for places in trie.levels:
        text_bytes[places] = by_turn[places - trie.base[trie.check[places]]]


def _join_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from rows sorted by path and id range; the ids run through a digest and are not kept."""
    current, digest, done = None, None, []
    for batch in batches:
        for row in batch.to_pylist():
            if current is None or row["sequence"] != current["sequence"]:
                if current:
                    done.append(current | {"ends_sha256": digest.hexdigest()})
                current, digest = row | {"n_convs": 0, "conv_id": row["ids"][0]}, hashlib.sha256()
            text = ",".join(map(str, row["ids"]))
            digest.update(("," + text if current["n_convs"] else text).encode())
            current["n_convs"] += len(row["ids"])
        yield _path_rows(done)
        done = []
    yield _path_rows([current | {"ends_sha256": digest.hexdigest()}] if current else [])


def _path_rows(rows: list[dict]) -> pa.RecordBatch:
    types = {"path": pa.binary(), "sizes": pa.list_(pa.int32()), "n_convs": pa.int64(), "conv_id": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_pydict({c: pa.array([r[c] for r in rows], t) for c, t in types.items()})


def distinct_paths(turns: DataFrame, conversations: DataFrame | None, id: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per distinct sequence of turns: hashes and text sizes of its turns, and the conversations that consist of it."""
    said, speaker = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    key = F.md5(F.concat(F.md5(speaker), said))
    entry = F.struct(F.col(turn).alias("turn"), key.alias("key"), F.octet_length(said).alias("size"))
    rows = turns.select(F.col(id).cast("long").alias("id"), entry.alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id).cast("long").alias("id")), allowMissingColumns=True)
    whole = rows.where("id IS NOT NULL").groupBy("id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    keys = F.array_join(F.transform("entries", lambda e: e.key), "")
    paths = whole.select("id", F.md5(keys).alias("sequence"), F.unhex(keys).alias("path"), F.transform("entries", lambda e: e.size).alias("sizes"))
    ranges = paths.groupBy("sequence", F.floor(F.col("id") / ID_RANGE).alias("range")).agg(
        F.sort_array(F.collect_list("id")).alias("ids"), F.first("path").alias("path"), F.first("sizes").alias("sizes")
    )
    return ranges.repartition("sequence").sortWithinPartitions("sequence", "range").mapInArrow(_join_members, PATH)


def _outer_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first = first if first is not None else batch.column(0)[0].as_py()
            last = batch.column(0)[-1].as_py()
    if first is not None:
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "first": [first], "last": [last]})


def _pack_task(shared: dict[int, tuple[int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that makes each batch of sorted paths a shard; ``shared`` holds what a task's outer paths share with their neighbours."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        before, last = shared.get(TaskContext.get().partitionId(), (-1, -1))
        for following in chain((b for b in batches if b.num_rows), [None]):
            if shard is not None:
                after = last if following is None else shared_turns(shard.column(0)[-1].as_py(), following.column(0)[0].as_py())
                yield describe_shard(shard, before, after)
                before = after
            shard = following

    return packed


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per distinct beginning of conversations, from the root without turns down to whole conversations.

    ``conversations`` may list further ids, which take part without turns if
    they have none. Columns: ``conv_id`` (the smallest conversation that begins
    so) and ``depth`` name a node; ``parent_conv_id``, null for the root;
    ``n_convs`` conversations begin so; ``n_children`` turns follow;
    ``n_leaves`` nodes without children lie at or below it; ``saved_tokens``
    sums (n_convs - 1) times the bytes of the last text over the same nodes;
    ``ends_sha256`` digests the ids, in order, of the conversations ending here.
    """
    paths = distinct_paths(turns, conversations, id, turn, role, text)
    dealt = F.substring("path", 1, KEY_BYTES * DEALT_TURNS)
    ordered = cut_lineage(paths.repartitionByRange(dealt).sortWithinPartitions("path"))

    @F.arrow_udf("int")
    def common(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array(map(shared_turns, one.to_pylist(), other.to_pylist()), pa.int32())

    outer = ordered.select("path").mapInArrow(_outer_paths, "part long, first binary, last binary")
    by_part = Window.orderBy("part")  # one small row per task
    beside = outer.select("part", "first", "last", F.lag("last").over(by_part).alias("previous"), F.lead("first").over(by_part).alias("next"))
    shared = {r["part"]: (r["before"], r["after"]) for r in beside.select("part", common("first", "previous").alias("before"), common("last", "next").alias("after")).collect()}

    nodes = stored(ordered.mapInArrow(_pack_task(shared), NODE))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.first(c, ignorenulls=True).alias(c) for c in ("depth", "parent_conv_id", "ends_sha256", "parent")]
    merged = nodes.where("node IS NOT NULL").groupBy("node").agg(F.min("conv_id").alias("conv_id"), *sums, *same)
    below = nodes.where("node IS NULL AND parent IS NOT NULL").unionByName(merged)
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    attached = below.join(above, "parent", "left").withColumn("parent_conv_id", F.col("above"))
    every = nodes.where("node IS NULL AND parent IS NULL").unionByName(attached.select(*nodes.columns))
    return every.select(*nodes.columns[:-3], F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
