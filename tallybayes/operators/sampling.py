"""Reproducible stratified train/test splits and per-split document counts.

The split gives exactly floor(n * percent / 100) documents of each label to
training. Documents are ordered within their label by a seeded 64-bit hash of
the id (ties by id), so the choice depends only on seed and id, never on row
order or partitioning.

Ranking a whole label in one window would put its largest class in a single
task. Instead the hash range is cut into buckets: rows are ranked within
(label, bucket), bucket sizes form a small table (labels x buckets rows) whose
running sums give each bucket's offset, and a row's rank in its label is its
bucket offset plus its rank in the bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Number of hash buckets a label is ranked in (the top bits of the hash).
SPLIT_BUCKETS = 4096
_BUCKET_SHIFT = 64 - 12


def split_corpus(
    docs: DataFrame,
    id_col: str,
    label_col: str,
    train_percent: int = 70,
    seed: int = 0,
) -> DataFrame:
    """(id, label, split): 'train' for the first floor(n * percent / 100) of each label, else 'test'.

    Rows with a NULL label get a NULL split.
    """
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.col(id_col))
    # Unsigned order of the hash: flip the sign bit so signed comparison sorts it.
    order = h.bitwiseXOR(F.lit(-(2**63)).cast("bigint"))
    rows = docs.select(
        F.col(id_col).alias("_id"),
        F.col(label_col).cast("string").alias("_label"),
        order.alias("_h"),
    ).withColumn("_bucket", F.shiftrightunsigned(F.col("_h").bitwiseXOR(F.lit(-(2**63)).cast("bigint")), _BUCKET_SHIFT))
    labelled = rows.where(F.col("_label").isNotNull())
    in_bucket = labelled.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_label", "_bucket").orderBy("_h", "_id"))
    )
    sizes = labelled.groupBy("_label", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    cum = Window.partitionBy("_label").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select(
        "_label",
        "_bucket",
        (F.sum("_size").over(cum) - F.col("_size")).alias("_offset"),
        F.sum("_size").over(Window.partitionBy("_label")).alias("_n"),
    )
    quota = F.floor(F.col("_n") * F.lit(train_percent) / F.lit(100))
    ranked = in_bucket.join(offsets, ["_label", "_bucket"]).select(
        "_id",
        "_label",
        F.when(F.col("_offset") + F.col("_rank") <= quota, F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )
    unlabelled = rows.where(F.col("_label").isNull()).select("_id", "_label", F.lit(None).cast("string").alias("split"))
    return ranked.unionByName(unlabelled).select(
        F.col("_id").alias(id_col), F.col("_label").alias("label"), "split"
    )


def split_census(docs: DataFrame, label_col: str, is_train) -> DataFrame:
    """(label, train, test, total) per label value (NULL is a label of its own)."""
    t = is_train if not isinstance(is_train, str) else F.col(is_train)
    return docs.groupBy(F.col(label_col).cast("string").alias("label")).agg(
        F.count_if(t).alias("train"),
        F.count_if(~t).alias("test"),
        F.count(F.lit(1)).alias("total"),
    )
