"""Packed key/value corpora: ``key`` = '<label>@<doc id>', ``value`` = the file's bytes.

The key is cut at its first '@', as the stored format defines, so a label
that itself holds '@' comes back truncated and the rest joins the id.
Records stored more than once collapse to one document; a key stored with
different values is *conflicting*: it is kept for review with NULL text and
left out of training and scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.functions.keys import after_first_at_or_empty, before_first_at
from tallybayes.functions.text import decode_utf8


def read_packed_corpus(packed: DataFrame, key_col: str = "key", value_col: str = "value") -> DataFrame:
    """(label, doc_id, text, copies, conflicting): one row per distinct key.

    Grouping by key aggregates partially, and each key's group holds only its
    few stored copies. Conflicts are detected by comparing the smallest and
    largest stored value, which needs no per-key set.
    """
    g = packed.groupBy(F.col(key_col).alias("key")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(value_col).alias("_lo"),
        F.max(value_col).alias("_hi"),
    )
    conflicting = F.col("_lo") != F.col("_hi")
    return g.select(
        before_first_at("key").alias("label"),
        after_first_at_or_empty("key").alias("doc_id"),
        F.when(~conflicting, decode_utf8("_lo")).alias("text"),
        "copies",
        conflicting.alias("conflicting"),
    )


def usable_documents(packed_docs: DataFrame) -> DataFrame:
    """(label, doc_id, text) of the non-conflicting documents."""
    return packed_docs.where(~F.col("conflicting")).select("label", "doc_id", "text")
