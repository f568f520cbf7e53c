"""Mixing documents of several sources to target weights.

The mix is a schedule of equally long slots. Slot i draws the golden-ratio
point frac(i * 0.618...), which falls into one source's share of the unit
interval; such points spread evenly, so every stretch of the schedule is close
to the target weights. A source's documents are put in a random but fixed
order and cut into blocks of as many words as a slot holds, and its r-th slot
takes its r-th block, starting over when the blocks are used up.

Sources are ordered by code point, null last, and weigh 1, 2, 3, repeating.
Their targets add up to all words; a target stops at ``MOST_PASSES`` times the
source's words, and the excess goes to the others by weight.

Documents without words take part with a size of 0. Rows that repeat an id
are separate documents in the schedule. Rows without an id are told apart by
their source and text, so only exact copies among them share a key. Sources without words get a target
of 0. An empty table gives an empty mix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tallybayes.session import cut_lineage

SLOT_WORDS = 32
MOST_PASSES = 3
GOLDEN_RATIO = 0.6180339887498949

#: Stretches into which a long order is cut so that no task has to walk through all of it.
STRETCHES = 512


@dataclass(frozen=True)
class Mix:
    """``documents``: key, place of the source, id, size, source_size, target. ``schedule``: slot, key, place, id, first_word and words taken from that document."""

    documents: DataFrame
    schedule: DataFrame

    def taken(self) -> DataFrame:
        """The rows of ``documents`` with ``taken``, the words that the schedule takes from each, repeats counted.

        Rows of one source that share a key have their words shared out by size.
        """
        names = ["key", "place"]
        words = self.schedule.groupBy(*names).agg(F.sum("words").alias("words"))
        together = self.documents.groupBy(*names).agg(F.sum("size").alias("together"))
        own = F.try_divide(F.col("size") * F.col("words"), F.col("together"))
        joined = self.documents.join(together, names).join(words, names, "left")
        return joined.withColumn("taken", F.coalesce(F.round(own), F.lit(0)).cast("long")).drop("words", "together")


def word_count(text: str) -> Column:
    """The number of runs of characters other than space, tab, LF, VT, FF and CR."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_key(id: str, text: str, source: str) -> Column:
    """What tells documents apart, never null: the id, or for a row without one its source and text. It hashes like the id."""
    unnamed = F.col(id).isNull()
    origin, content = F.when(unnamed, F.col(source).cast("string")), F.when(unnamed, F.md5(text))
    return F.struct(F.col(id).alias("id"), origin.alias("source"), content.alias("content"))


def targets(sizes: list[int], weights: list[int]) -> list[float]:
    """The sum of all sizes shared by weight, with no share above ``MOST_PASSES`` times its size."""
    shares, free, left = [0.0] * len(sizes), [i for i, n in enumerate(sizes) if n], float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * unit > MOST_PASSES * sizes[i]]
        for i in full or free:
            shares[i] = float(MOST_PASSES * sizes[i]) if full else weights[i] * unit
            left -= shares[i]
        free = [i for i in free if i not in set(full)] if full else []
    return shares


def words_before(rows: DataFrame, group: str, stretch: Column, order: list[str], value: str) -> DataFrame:
    """Adds ``before``: the sum of ``value`` over the group's earlier rows, by stretch and then by ``order``.

    Sums per stretch are added up first, so that the window over single rows
    covers one stretch of a group and not a whole, possibly very large, group.
    """
    rows = rows.withColumn("stretch", stretch)
    sums = rows.groupBy(group, "stretch").agg(F.sum(value).alias("sum"))
    earlier = Window.partitionBy(group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(group, "stretch", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("stretch_start"))
    within = Window.partitionBy(group, "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("inside", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return summed.join(starts, [group, "stretch"]).withColumn("before", F.col("inside") + F.col("stretch_start")).drop("stretch", "inside", "stretch_start")


def mix_sources(documents: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17) -> Mix:
    """Schedule all documents so that their sources approach the target weights."""
    spark = documents.sparkSession
    sized = cut_lineage(documents.select(document_key(id, text, source).alias("key"), F.col(source).cast("string").alias("source"), word_count(text).alias("size")))
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("n")).collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["n"] for r in sources]
    wanted = targets(sizes, [1 + i % 3 for i in range(len(sizes))])
    total = sum(sizes)
    bounds = np.cumsum(wanted) / max(total, 1)
    table = spark.createDataFrame(
        [(r["source"], i, r["n"], t, -(-r["n"] // SLOT_WORDS)) for i, (r, t) in enumerate(zip(sources, wanted, strict=True))],
        "name string, place int, source_size long, target double, blocks long",
    )
    placed = sized.join(table, F.col("source").eqNullSafe(F.col("name"))).select("key", "size", "place", "source_size", "target", "blocks")

    @F.arrow_udf(IntegerType())
    def drawn(points: pa.Array) -> pa.Array:
        places = np.searchsorted(bounds, points.to_numpy(zero_copy_only=False), "right")
        return pa.array(np.minimum(places, len(bounds) - 1).astype(np.int32))

    n_slots = -(-total // SLOT_WORDS)
    slots = spark.range(n_slots).select(F.col("id").alias("slot"), drawn((F.col("id") + 0.5) * GOLDEN_RATIO % 1.0).alias("place"), F.lit(1).alias("one"))
    ranked = words_before(slots, "place", F.floor(F.col("slot") * STRETCHES / max(n_slots, 1)), ["slot"], "one")
    passes = ranked.join(table.select("place", "blocks"), "place").where(F.col("before") < MOST_PASSES * F.col("blocks"))
    taken = passes.select("place", "slot", (F.col("before") % F.col("blocks")).alias("block"))

    shuffled = placed.where("size > 0").withColumn("shuffle", F.xxhash64(F.lit(seed), "key"))
    laid = words_before(shuffled, "place", F.pmod("shuffle", F.lit(STRETCHES)), ["shuffle", "key", "size"], "size")
    first, last = F.floor(F.col("before") / SLOT_WORDS), F.floor((F.col("before") + F.col("size") - 1) / SLOT_WORDS)
    blocks = laid.withColumn("block", F.explode(F.sequence(first, last)))
    begins = F.greatest(F.col("before"), F.col("block") * SLOT_WORDS)
    ends = F.least(F.col("before") + F.col("size"), (F.col("block") + 1) * SLOT_WORDS)
    parts = blocks.select("place", "block", "key", (begins - F.col("before")).alias("first_word"), (ends - begins).alias("words"))
    schedule = taken.join(parts, ["place", "block"]).select("slot", "key", "place", "key.id", "first_word", "words")
    return Mix(placed.select("key", "place", "key.id", "size", "source_size", "target"), schedule)
