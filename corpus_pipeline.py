"""A corpus pipeline: from raw documents to packed training sequences in five stages.

``STAGES`` lists (name, function) pairs. Each function takes (spark, docs,
sf_dir) and returns a DataFrame; ``run`` stores it as Parquet in the shared
work folder and reads it again as the next stage's documents. All stages but
the last return the columns of their input. Null ids, texts, languages and
sources pass through as the operators' docstrings say; extra columns stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.llm import language, mixing, near_dedup, packing, quality
from tallybayes.session import cut_lineage, job_dir
from tallybayes.sources.tables import table_path


#: The share of its letters that a document's main language must hold.
MAIN_LANGUAGE = 0.5


#: Documents handed to a Python worker at once. Spark buffers them outside the heap, and texts are long.
ROWS_PER_BATCH = 1000


def _bound_batches(spark: SparkSession) -> None:
    """Keep the buffers between Spark and its Python workers small for the rest of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in which one language holds at least ``MAIN_LANGUAGE`` of the letters; texts without letters go."""
    _bound_batches(spark)
    found = language.identify(language.fit(docs))("text")
    return docs.where((found["lang"] != language.UNKNOWN) & (found["score"] >= MAIN_LANGUAGE))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    _bound_batches(spark)
    judge = quality.judge(quality.learn_references(docs))
    return docs.where(judge("text")["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of exact and near copies, and documents without an id."""
    _bound_batches(spark)
    classes = near_dedup.near_duplicates(docs, "doc_id", "text")
    dropped = classes.where("doc_id != class_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document as often as the mix takes it, rounded at random but reproducibly, so sources keep their weights."""
    mix = mixing.mix_sources(docs)
    taken = mix.schedule.groupBy("key").agg(F.sum("words").alias("taken"))
    share = taken.join(mix.documents.groupBy("key").agg(F.sum("size").alias("size")), "key").select("key", (F.col("taken") / F.col("size")).alias("passes"))
    chance = F.pmod(F.xxhash64(F.lit(5), "key"), F.lit(1_000_000)) / 1_000_000
    copies = cut_lineage(share.select(F.col("key").alias("mixed_key"), F.floor(F.col("passes") + chance).cast("int").alias("copies")).where("copies > 0"))
    joined = docs.join(copies, mixing.document_key("doc_id", "text", "source") == copies["mixed_key"])
    row = F.struct(*(docs[c] for c in docs.columns))
    return joined.select(F.explode(F.array_repeat(row, copies["copies"])).alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as pieces of full training sequences."""
    _bound_batches(spark)
    return packing.pack(docs)


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = job_dir(spark, "corpus_pipeline", uuid.uuid4().hex)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
