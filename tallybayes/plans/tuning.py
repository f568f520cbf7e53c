"""Jobs that improve the file corpus and the classifier's settings before a model is trained for good."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.operators import leave_one_out as L
from tallybayes.operators import model as M
from tallybayes.operators import scoring as S
from tallybayes.operators import vocabulary as V
from tallybayes.operators.settings_search import try_settings
from tallybayes.operators.tokens import TextSettings
from tallybayes.plans import file_corpus as FC
from tallybayes.session import output_path
from tallybayes.sources import corpus as C
from tallybayes.sources import model_store as MS
from tallybayes.sources.tables import read_table

_KEYS = ["label", "doc_id"]

#: Vocabulary sizes that are compared; None keeps every word.
VOCABULARY_SIZES = (100, 1_000, 10_000, None)
#: Training files changed since then are held back to compare settings.
VALIDATION_START = "2026-10-01 00:00:00+00:00"
#: What reports call a smoothing.
_SMOOTHING_NAMES = {"add_one": "default", "laplace": "laplace"}


def find_mislabelled_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(split, label, doc_id, suggested, suggested_score, label_score): files that a model of all other files puts in another class."""
    keys = ["split", *_KEYS]
    return L.suspected_labels(L.leave_one_out_scores(FC.corpus(spark, tables_dir), keys), keys)


def shrink_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(size, words, test_documents, correct): the classifier with only its most informative words; the ranked words are stored."""
    docs = FC.corpus(spark, tables_dir)
    train = docs.where("split = 'train'")
    out = output_path(spark, "shrink_vocabulary", tables_dir, "ranked_words")
    V.rank_words(V.word_information(train, _KEYS)).write.mode("overwrite").parquet(out)
    return V.compare_vocabularies(FC.trained(spark, tables_dir), spark.read.parquet(out), docs.where("split = 'test'"), _KEYS, VOCABULARY_SIZES)


def stop_lists(spark: SparkSession, tables_dir: str) -> dict[int, tuple[str, ...]]:
    """The words of every user-edited stop list. They become part of a model's settings, so they are read as a whole."""
    words = defaultdict(set)
    for row in read_table(spark, tables_dir, "stop_lists").select("list_id", "word").distinct().collect():
        words[row.list_id] |= {row.word} - {None}
    return {list_id: tuple(sorted(words[list_id])) for list_id in sorted(words)}


def choose_training_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(list_id, split_compounds, smoothing, validated, correct, chosen, test_correct) per combination of settings.

    The combination with most correct predictions for the newest training files
    is trained on all training files and stored with its settings. Ties go to the
    smaller list, then to whole compounds, then to the default smoothing.
    """
    entries = C.classify_entries(FC.listing(spark, tables_dir), FC.CORPUS_ROOT).where(F.col("reason").isNull())
    docs = C.decode_documents(entries.select("split", *_KEYS, "modification_time", "content"))
    train, test = docs.where("split = 'train'"), docs.where("split = 'test'")
    newest = F.coalesce(F.col("modification_time") >= F.lit(VALIDATION_START).cast("timestamp"), F.lit(False))
    lists = stop_lists(spark, tables_dir)
    if not lists:
        raise ValueError("there is no stop list to choose from")
    tried = try_settings(train.where(~newest), train.where(newest), _KEYS, lists).collect()
    best = min(tried, key=lambda r: (-r.correct, r.list_id, r.split_compounds, M.SMOOTHINGS.index(r.smoothing)))

    store = output_path(spark, "choose_training_settings", tables_dir, "model")
    MS.replace_model(M.fit(train, settings=TextSettings(lists[best.list_id], best.split_compounds), smoothing=best.smoothing), store)
    predictions = S.classify(test, MS.load_model(spark, store), _KEYS)
    test_correct = predictions.where(F.col("predicted") == F.col("label")).count()
    rows = [
        (r.list_id, r.split_compounds, _SMOOTHING_NAMES[r.smoothing], r.validated, r.correct, r == best, test_correct if r == best else None) for r in tried
    ]
    schema = "list_id long, split_compounds boolean, smoothing string, validated long, correct long, chosen boolean, test_correct long"
    return spark.createDataFrame(rows, schema)
