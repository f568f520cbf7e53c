"""Jobs that apply each operator to a whole table, as ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.llm import language, licenses, mixing, near_dedup, packing, quality, token_counts, toxicity, url_filter, vector_search, whitening
from tallybayes.llm.texts import crc_fold, sample_by_hash, stored
from tallybayes.sources.tables import table_path


#: Labelled documents that the toxicity model learns from, about.
TOXICITY_EXAMPLES = 20_000
#: Tokens that a training sequence holds; longer documents have to be cut.
TOKEN_LIMIT = 1024


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, beside its source's size and target."""
    taken = mixing.mix_sources(_table(spark, tables_dir, "documents")).taken()
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL, with the rule or terms behind it."""
    return _table(spark, tables_dir, "pages").select("page_id", url_filter.judge_url()("url").alias("r")).select("page_id", "r.*")


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of copies and near copies that each document belongs to; a class is named by its smallest id."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled documents outside the held-out fold.

    The examples are chosen by id before their texts are read, so that only few texts move.
    """
    documents = _table(spark, tables_dir, "documents")
    held_out = crc_fold("doc_id", 5) == 0
    labels = _table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic").dropna()
    chosen = stored(sample_by_hash(labels, "doc_id", TOXICITY_EXAMPLES))
    model = toxicity.fit(stored(documents.select("doc_id", "text").join(chosen, "doc_id")), most_documents=2 * TOXICITY_EXAMPLES)
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.score(model)("text").alias("r"))
    return scored.select("doc_id", "held_out", "r.score", (F.col("r.score") >= 0.5).cast("int").alias("predicted"), "r.suspicious")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances to ordinary text and the verdict for every document."""
    documents = _table(spark, tables_dir, "documents")
    judge = quality.judge(quality.learn_references(documents))
    return documents.select("doc_id", judge("text").alias("r")).select("doc_id", "r.*")


def pack_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its tokens."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names, and the licence sentences found in it."""
    return _table(spark, tables_dir, "documents").select("doc_id", licenses.find_licenses()("text").alias("r")).select("doc_id", "r.*")


def find_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    documents = _table(spark, tables_dir, "documents")
    held_out = crc_fold("doc_id", 4) == 2
    identify = language.identify(language.fit(documents.where(~held_out)))
    scored = documents.select("doc_id", held_out.alias("held_out"), identify("text").alias("r"))
    return scored.select("doc_id", "held_out", F.col("r.lang").alias("lang_pred"), "r.score", "r.spans")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it is longer than a training sequence."""
    counted = _table(spark, tables_dir, "documents").select("doc_id", "text", token_counts.count_tokens()("text").alias("n_tokens"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whitened coordinates of every vector on the sixteen leading components."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"))
