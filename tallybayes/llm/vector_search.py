"""Nearest neighbours by cosine with vantage-point trees, one per shard of the vectors.

A tree splits its vectors at the median distance to a vantage point, again and
again. A search skips a half when the triangle inequality rules it out: the
query's distance to the boundary exceeds the distance of its k-th best match.
``factor`` multiplies the former, so larger factors skip more; a factor of 1
gives exact results. Distances are those between vectors of length 1, which
order vectors as the cosine does.

Vectors are dealt to cells, each around the nearest of a bounded number of
pivots, and cells to shards of a bounded size. A query first searches the
shards of its own cell. The k-th best distance found there and the triangle
inequality, again relaxed by ``factor``, then rule out whole cells; only the
others are searched too. Blocks of queries have a bounded size as well.

Vectors that are null, zero or hold null or non-finite components take no
part, nor do rows without an id. Repeated rows count once. Equal scores go to
the smaller id, so of equal vectors only the k + 1 smallest ids can be among a
query's matches, and large groups of equal vectors cost little more than one.
Vectors must have equal lengths. Without queries or candidates the result is
empty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybayes.session import cut_lineage

SHARD_VECTORS = 4096
BLOCK_QUERIES = 1024
LEAF = 64
#: Cells at most. Every task holds their pivots; a cell with more vectors than a shard takes has several shards.
MOST_CELLS = 1024

#: Further matches per shard beyond k, so that rounding in the search can't push out a true one.
SPARE = 3
#: Far more than the rounding error of a distance.
ROUNDING = 1e-6


def usable_vectors(rows: DataFrame, id: str, vector: str) -> DataFrame:
    """The rows ``id``, ``v`` (doubles) that can take part."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(id).cast("long").alias("id"), v.alias("v")).where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all unit vectors of ``a`` and all of ``b``."""
    return np.sqrt(np.maximum(2 - 2 * a @ b.T, 0))


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the vectors and a radius for each.

    A part of more than ``LEAF`` vectors begins with its vantage point; the
    nearer half of the others follows, then the farther half, and the vantage
    point's radius is the distance between them.
    """
    unit, order, radius = _unit(vectors), np.arange(len(vectors)), np.zeros(len(vectors))
    parts = [(0, len(vectors))]
    while parts:
        start, end = parts.pop()
        if end - start <= LEAF:
            continue
        members = order[start:end]
        distance = np.sqrt(np.maximum(2 - 2 * unit[members[1:]] @ unit[members[0]], 0))
        by_distance = np.argsort(distance, kind="stable")
        order[start + 1 : end] = members[1:][by_distance]
        middle = (start + 1 + end) // 2
        radius[start] = distance[by_distance[middle - start - 1]]
        parts += [(start + 1, middle), (middle, end)]
    return order, radius


def search_tree(points: np.ndarray, radius: np.ndarray, queries: np.ndarray, limits: np.ndarray, k: int, factor: float) -> np.ndarray:
    """For each query the places of its k nearest points (unit vectors in tree order) within its limit; -1 where there are fewer."""
    found = np.full((len(queries), k), -1)
    distances = np.repeat(limits[:, None], k, axis=1)

    def offer(who: np.ndarray, start: int, end: int) -> None:
        near = _distances(queries[who], points[start:end])
        every = np.concatenate([distances[who], near], 1)
        places = np.concatenate([found[who], np.broadcast_to(np.arange(start, end), near.shape)], 1)
        best = np.argpartition(every, k - 1, axis=1)[:, :k]
        distances[who], found[who] = np.take_along_axis(every, best, 1), np.take_along_axis(places, best, 1)

    def split(who: np.ndarray, start: int, end: int) -> tuple[int, np.ndarray]:
        """Where the farther half begins, and how far beyond the boundary each query lies."""
        return (start + 1 + end) // 2, _distances(queries[who], points[start : start + 1])[:, 0] - radius[start]

    home = np.full(len(queries), -1)  # where the leaf begins that a query itself would lie in; its matches give a first bound
    parts = [(np.arange(len(queries)), 0, len(points))]
    while parts:
        who, start, end = parts.pop()
        if end - start > LEAF:
            middle, beyond = split(who, start, end)
            parts += [(who[beyond < 0], start + 1, middle), (who[beyond >= 0], middle, end)]
        elif len(who):
            offer(who, start, end)
            home[who] = start

    parts = [(np.arange(len(queries)), np.zeros(len(queries)), 0, len(points))]
    while parts:
        who, reach, start, end = parts.pop()
        who = who[reach <= distances[who].max(1)]
        if end - start <= LEAF:
            offer(who[home[who] != start], start, end)
        elif len(who):
            offer(who, start, start + 1)
            middle, beyond = split(who, start, end)
            parts += [(who, factor * np.maximum(beyond, 0), start + 1, middle), (who, factor * np.maximum(-beyond, 0), middle, end)]
    return found


def _index_shard(rows: pa.Table) -> pa.Table:
    vectors, inverse = np.unique(_matrix(rows["v"]), axis=0, return_inverse=True)
    order, radius = build_tree(vectors)
    place = np.argsort(order)[inverse.ravel()]
    ids = rows["id"].to_numpy()
    by_place = np.lexsort((ids, place))
    counts = np.bincount(place, minlength=len(vectors))
    return pa.table(
        {
            "shard": rows["shard"].slice(0, 1),
            "points": [vectors[order].tobytes()],
            "radius": [radius.tobytes()],
            "ids": [ids[by_place].tobytes()],
            "ids_per_point": [counts.tobytes()],
        }
    )


def _pack_queries(rows: pa.Table) -> pa.Table:
    ids, cells, reach = (rows[c].to_numpy().tobytes() for c in ("id", "cell", "reach"))
    return pa.table({"query_ids": [ids], "cells": [cells], "queries": [_matrix(rows["v"]).tobytes()], "reach": [reach]})


def choose_pivots(vectors: DataFrame, n: int) -> np.ndarray:
    """Up to ``n`` different directions among the vectors, chosen by a hash of their ids."""
    chosen = vectors.orderBy(F.xxhash64(F.lit(29), "id"), "id").limit(4 * n).select("v").toArrow()
    unit = np.unique(_unit(_matrix(chosen["v"])), axis=0) if len(chosen) else np.zeros((0, 0))
    return np.random.default_rng(29).permutation(unit)[:n]


def _in_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The vectors, each with the ``cell`` of its nearest pivot and the distance ``away`` from it. Without pivots no row is left."""

    def placed(batches):
        for batch in batches:
            for start in range(0, len(batch) if len(pivots) else 0, BLOCK_QUERIES):
                rows = pa.Table.from_batches([batch.slice(start, BLOCK_QUERIES)])
                away = _distances(_unit(_matrix(rows["v"])), pivots)
                yield from rows.append_column("cell", pa.array(away.argmin(1), pa.int32())).append_column("away", pa.array(away.min(1))).to_batches()

    return vectors.mapInArrow(placed, "id long, v array<double>, cell int, away double")


@dataclass(frozen=True)
class Parts:
    """For each cell the number of its first part, how many parts it has, and its radius."""

    first: np.ndarray
    number: np.ndarray
    radius: np.ndarray

    def deal(self, rows: DataFrame, name: str) -> DataFrame:
        """The rows with the part ``name`` of their cell that each is dealt to, evenly."""
        first, number = (F.get(F.lit(a.tolist() or [0]), F.col("cell")) for a in (self.first, self.number))
        return rows.withColumn(name, (first + F.pmod(F.xxhash64("id", "v"), number)).cast("int"))


def _parts(rows: DataFrame, cells: int, size: int, shared: bool = False) -> Parts:
    """Parts of about ``size`` rows for each cell; neighbouring small cells may share one."""
    members, radius = np.zeros(cells, np.int64), np.zeros(cells)
    for cell, n, away in rows.groupBy("cell").agg(F.count("*"), F.max("away")).collect():
        members[cell], radius[cell] = n, away
    number = -(-members // size)
    return Parts((np.cumsum(members) - members) // size if shared else np.cumsum(number) - number, number, radius)


def least_distances(queries: np.ndarray, pivots: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How near a vector of each cell can be to each query (unit vectors), by the triangle inequality.

    A cell's vectors lie within its radius, and no nearer to the query's own pivot than to theirs.
    """
    away = _distances(queries, pivots)
    return np.maximum(away - radius, (away - away.min(1, keepdims=True)) / 2)


def nearest(
    vectors: DataFrame, queries: DataFrame, id: str = "vec_id", vector: str = "embedding", k: int = 5, factor: float = 3.0, shard_size: int = SHARD_VECTORS
) -> DataFrame:
    """The ``k`` nearest ``vectors`` of every row of ``queries`` but itself: query_id, rank (from 1), ``id`` column, score (cosine)."""
    usable = usable_vectors(vectors, id, vector)
    pivots = choose_pivots(usable, min(MOST_CELLS, -(-max(1, usable.count()) // shard_size)))
    equal = Window.partitionBy("v").orderBy("id")
    points = usable.distinct().withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1).select("id", "v")
    placed = cut_lineage(_in_cells(points, pivots))
    shards = _parts(placed, len(pivots), shard_size)
    index = cut_lineage(
        shards.deal(placed, "shard").groupBy("shard").applyInArrow(_index_shard, "shard int, points binary, radius binary, ids binary, ids_per_point binary")
    )
    asked = cut_lineage(_in_cells(usable_vectors(queries, id, vector).distinct(), pivots))
    blocks = _parts(asked, len(pivots), BLOCK_QUERIES, shared=True)

    def visits(batches, at_home: bool):
        for batch in batches:
            for block in batch.to_pylist():
                ids, limits = np.frombuffer(block["query_ids"], np.int64), np.frombuffer(block["reach"])
                rows = np.frombuffer(block["queries"]).reshape(len(ids), -1)
                wanted = np.frombuffer(block["cells"], np.int32)[:, None] == np.arange(len(pivots))
                if not at_home:
                    wanted = ~wanted & (factor * least_distances(_unit(rows), pivots, shards.radius) <= limits[:, None])
                for cell in np.flatnonzero(wanted.any(0)):
                    who = wanted[:, cell]
                    packed = {"query_ids": [ids[who].tobytes()], "queries": [rows[who].tobytes()], "reach": [limits[who].tobytes()]}
                    for shard in range(shards.first[cell], shards.first[cell] + shards.number[cell]):
                        yield pa.RecordBatch.from_pydict({"to_shard": pa.array([shard], pa.int32()), **packed})

    def searched(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield _search_shard(row, k, factor)

    def search(rows: DataFrame, at_home: bool) -> DataFrame:
        packed = blocks.deal(rows, "block").groupBy("block").applyInArrow(_pack_queries, "query_ids binary, cells binary, queries binary, reach binary")
        sent = packed.mapInArrow(lambda batches: visits(batches, at_home), "to_shard int, query_ids binary, queries binary, reach binary")
        # A block goes to many shards, which size estimates don't foresee: left to them, Spark would collect all copies for a broadcast.
        return sent.join(index.hint("merge"), sent["to_shard"] == index["shard"]).mapInArrow(searched, "query_id long, id long, score double")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def best(matches: DataFrame) -> DataFrame:
        distinct = matches.groupBy("query_id", "id").agg(F.max("score").alias("score"))
        return distinct.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = cut_lineage(best(search(asked.withColumn("reach", F.lit(float("inf"))), at_home=True)))
    reach = near.where(F.col("rank") == k).select("query_id", (F.sqrt(F.greatest(2 - 2 * F.col("score"), F.lit(0.0))) + ROUNDING).alias("found"))
    limited = asked.join(reach, asked["id"] == reach["query_id"], "left").select(*asked.columns, F.coalesce("found", F.lit(float("inf"))).alias("reach"))
    every = near.drop("rank").unionByName(search(limited, at_home=False))
    return best(every).select("query_id", "rank", F.col("id").alias(id), "score")


def _search_shard(row: dict, k: int, factor: float) -> pa.RecordBatch:
    """The best matches of a block of queries in one shard, with their exact scores."""
    query_ids, radius, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["radius"]), np.frombuffer(row["ids"], np.int64)
    counts = np.frombuffer(row["ids_per_point"], np.int64)
    points, queries = np.frombuffer(row["points"]).reshape(len(radius), -1), np.frombuffer(row["queries"]).reshape(len(query_ids), -1)
    found = search_tree(_unit(points), radius, _unit(queries), np.frombuffer(row["reach"]), k + 1 + SPARE, factor)
    query, rank = np.nonzero(found >= 0)
    point = found[query, rank]
    q, p = queries[query], points[point]
    score = (q * p).sum(1) / (np.sqrt((q * q).sum(1)) * np.sqrt((p * p).sum(1)))
    copies = np.minimum(counts[point], k + 1)  # of equal vectors only those with the smallest ids can be among the k nearest
    match = np.repeat(np.arange(len(point)), copies)
    first = (np.cumsum(counts) - counts)[point]
    other = ids[first[match] + np.arange(len(match)) - np.repeat(np.cumsum(copies) - copies, copies)]
    differs = other != query_ids[query[match]]
    return pa.RecordBatch.from_pydict({"query_id": query_ids[query[match]][differs], "id": other[differs], "score": score[match][differs]})
