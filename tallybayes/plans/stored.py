"""Jobs over data stored by earlier runs: packed corpora, predictions and saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybayes.operators import evaluation as E
from tallybayes.operators import model as M
from tallybayes.operators import scoring as S
from tallybayes.operators.drift import word_drift
from tallybayes.plans import file_corpus as FC
from tallybayes.functions.text import decode_utf8
from tallybayes.session import cut_lineage, input_job_dir, output_path
from tallybayes.sources import corpus as C
from tallybayes.sources import model_store as MS
from tallybayes.sources import packed as PK
from tallybayes.sources import predictions as PR
from tallybayes.sources import storage
from tallybayes.sources.tables import read_table

_KEYS = ["label", "doc_id"]


# --- packed corpora ---------------------------------------------------------


def packed_documents(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """The packed corpus read into documents, stored once for the job and read back.

    Resolving repeated records groups every stored value by key (a shuffle of
    the whole corpus); storing the result means the job's later steps read
    it instead of repeating that shuffle.
    """
    out = output_path(spark, job, tables_dir, "documents")
    PK.read_packed_corpus(read_table(spark, tables_dir, "packed_docs")).write.mode(
        "overwrite"
    ).parquet(out)
    return spark.read.parquet(out)


def read_packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, doc_id, text, copies, conflicting) per key; conflicting keys are stored for review."""
    docs = packed_documents(spark, tables_dir, "read_packed_corpus")
    out = output_path(spark, "read_packed_corpus", tables_dir, "conflicts")
    docs.where(F.col("conflicting")).write.mode("overwrite").parquet(out)
    return docs


def train_from_packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the non-conflicting packed documents, store the model, return its counts."""
    out = output_path(spark, "train_from_packed_corpus", tables_dir, "model")
    docs = PK.usable_documents(packed_documents(spark, tables_dir, "train_from_packed_corpus"))
    MS.save_model(M.fit(docs), out)
    return MS.load_model(spark, out).combined()


def evaluate_on_packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of the file-corpus model classifying the packed corpus's documents."""
    model = FC.trained(spark, tables_dir)
    test = PK.usable_documents(packed_documents(spark, tables_dir, "evaluate_on_packed_corpus"))
    return E.evaluation_report(S.classify(test, model, _KEYS))


# --- stored predictions -------------------------------------------------------


def parsed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.parse_prediction_records(read_table(spark, tables_dir, "prediction_runs"))


def read_prediction_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(run_id, label, doc_id, predicted, score, written_at, malformed) per distinct record."""
    return parsed_runs(spark, tables_dir)


def _usable(preds: DataFrame) -> DataFrame:
    return preds.where(F.col("predicted").isNotNull() & (F.col("predicted") != ""))


def evaluate_prediction_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run report: per-class, micro and macro rows for each run_id."""
    preds = _usable(parsed_runs(spark, tables_dir))
    return E.grouped_evaluation_report(preds, "run_id").select(
        "run_id", "scope", "label", "tp", "fn", "fp", "tn", "precision", "recall", "f1"
    )


def run_changes(predictions: DataFrame) -> DataFrame:
    """Per (run_id, label), how predictions compare with those for the same documents in the latest earlier run that has them.

    documents = first_scored (no earlier prediction) + kept_right + fixed (only
    the new one is right) + broken (only the old one was) + kept_wrong.
    """
    runs = Window.partitionBy("label", "doc_id").orderBy("run_id")
    paired = predictions.withColumn("old", F.lag("predicted").over(runs))
    seen, right, was_right = F.col("old").isNotNull(), F.col("predicted") == F.col("label"), F.col("old") == F.col("label")
    return paired.groupBy("run_id", "label").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(~seen).alias("first_scored"),
        F.count_if(seen & right & was_right).alias("kept_right"),
        F.count_if(seen & right & ~was_right).alias("fixed"),
        F.count_if(seen & ~right & was_right).alias("broken"),
        F.count_if(seen & ~right & ~was_right).alias("kept_wrong"),
    )


def prediction_run_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(run_id, label, documents, first_scored, kept_right, fixed, broken, kept_wrong): what each scoring run changed."""
    return run_changes(_usable(parsed_runs(spark, tables_dir)))


def _versions(spark: SparkSession, table: str) -> list[str]:
    """Committed version folders of a versioned table, oldest first."""
    names = sorted(n for n in storage.child_names(spark, table) if n.startswith("version-"))
    return [n for n in names if storage.exists(spark, f"{table}/{n}/_COMMITTED")]


def _commit(spark: SparkSession, folder: str) -> None:
    spark.range(1).write.mode("overwrite").parquet(f"{folder}/_COMMITTED")


def upsert_latest(spark: SparkSession, incoming: DataFrame, table: str) -> DataFrame:
    """Merge parsed predictions into the current-predictions table and return it.

    The table is kept as committed version folders; a new version is written
    only when some incoming row beats the stored one for its key, so a rerun
    over the same runs changes nothing. Readers never see a partial version.
    """
    versions = _versions(spark, table)
    # Stored once: both the change test and the new version read the winners.
    winners = cut_lineage(PR.latest_predictions(incoming))
    if not versions:
        current = None
        changed = winners
    else:
        current = spark.read.parquet(f"{table}/{versions[-1]}/rows")
        c = current.select(*_KEYS, F.struct("written_at", "run_id").alias("_old"))
        changed = (
            winners.join(c, _KEYS, "left")
            .where(F.col("_old").isNull() | (F.struct("written_at", "run_id") > F.col("_old")))
            .drop("_old")
        )
        if changed.limit(1).count() == 0:
            return current
    merged = changed if current is None else current.join(changed.select(*_KEYS), _KEYS, "left_anti").unionByName(changed)
    number = int(versions[-1].split("-")[1]) + 1 if versions else 1
    folder = f"{table}/version-{number:06d}"
    merged.write.mode("overwrite").parquet(f"{folder}/rows")
    _commit(spark, folder)
    return spark.read.parquet(f"{folder}/rows")


def latest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, doc_id, predicted, score, run_id, written_at): the current prediction per document."""
    table = input_job_dir(spark, "latest_predictions", tables_dir)
    return upsert_latest(spark, parsed_runs(spark, tables_dir), table).select(
        "label", "doc_id", "predicted", "score", "run_id", "written_at"
    )


def evaluate_latest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report over the merged current predictions of all runs."""
    current = PR.latest_predictions(parsed_runs(spark, tables_dir))
    return E.evaluation_report(_usable(current))


# --- saved models -------------------------------------------------------------


def saved_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MS.read_saved_word_counts(read_table(spark, tables_dir, "saved_word_counts"))


def saved_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MS.read_saved_class_counts(read_table(spark, tables_dir, "saved_class_counts"))


def read_saved_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, word, word_count, wrapped) from the saved '@'-keyed word counts."""
    return saved_word_counts(spark, tables_dir)


def read_saved_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, doc_count, token_total) from the saved per-class counts."""
    return saved_class_counts(spark, tables_dir)


def validate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, problem, detail) for every inconsistency of the saved model."""
    return MS.validate_saved_model(saved_word_counts(spark, tables_dir), saved_class_counts(spark, tables_dir))


def saved_model(spark: SparkSession, tables_dir: str) -> M.NaiveBayesModel:
    """The saved model, checked and ready for scoring; raises if it must not be used."""
    wc = saved_word_counts(spark, tables_dir)
    cc = saved_class_counts(spark, tables_dir)
    MS.require_scorable(MS.validate_saved_model(wc, cc))
    return MS.model_from_saved(wc, cc).materialize()


def classify_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, doc_id, predicted, score) of the file corpus's test documents under the saved model."""
    model = saved_model(spark, tables_dir)
    test = FC.corpus(spark, tables_dir).where(F.col("split") == "test")
    preds = S.classify(test, model, _KEYS)
    return FC.write_predictions(preds, output_path(spark, "classify_with_saved_model", tables_dir, "predictions"))


def class_word_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, word, saved_count, new_count, saved_share, new_share, change, rank): how far the saved model is from a new one."""
    return word_drift(saved_word_counts(spark, tables_dir), FC.trained(spark, tables_dir).word_counts)


def promote_better(path: str, new: M.NaiveBayesModel, test: DataFrame) -> DataFrame:
    """(model, test_documents, correct, promoted) for the model stored at ``path`` ('saved') and ``new``.

    The one that classifies more test documents correctly is the stored model
    afterwards. With equal numbers the stored one stays as it is.
    """
    spark = test.sparkSession
    right = F.count_if(F.col("predicted") == F.col("label")).alias("correct")
    models = {"saved": MS.load_model(spark, path), "new": new}
    results = {name: S.classify(test, m, _KEYS).agg(F.count(F.lit(1)).alias("test_documents"), right).first() for name, m in models.items()}
    better = results["new"]["correct"] > results["saved"]["correct"]
    if better:
        MS.replace_model(new, path)
    rows = [(name, r["test_documents"], r["correct"], (name == "new") == better) for name, r in results.items()]
    return spark.createDataFrame(rows, "model string, test_documents long, correct long, promoted boolean")


def promote_better_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(model, test_documents, correct, promoted): the saved model against one trained on the file corpus; the better is stored."""
    store = output_path(spark, "promote_better_model", tables_dir, "model")
    MS.replace_model(saved_model(spark, tables_dir), store)
    test = FC.corpus(spark, tables_dir).where(F.col("split") == "test")
    return promote_better(store, FC.trained(spark, tables_dir), test)


def _content_mark(rows: DataFrame) -> str:
    """Row count and order-free hash of a table's values; equal for equal content, whatever the files' times."""
    r = rows.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{r['n']}:{r['h']}"


def update_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the file corpus's training counts to the saved model and store the merged model.

    The merged model is always the saved one plus the counts of the corpus as
    it is now, so no document is ever added twice, an edited one counts with
    its present words, and a replaced saved model is used. Each committed
    version records what it was made from (paths and contents, not times);
    while that is unchanged, the stored model is returned as it is.
    """
    store = input_job_dir(spark, "update_saved_model", tables_dir, version=2)
    train = C.classify_entries(FC.listing(spark, tables_dir), FC.CORPUS_ROOT).where(F.col("reason").isNull() & (F.col("split") == "train"))
    wc, cc = saved_word_counts(spark, tables_dir), saved_class_counts(spark, tables_dir)
    sources = {"corpus": train.select("path", "content"), "words": wc, "classes": cc}
    marks = ";".join(f"{name}={_content_mark(rows)}" for name, rows in sources.items())
    versions = _versions(spark, store)
    if versions and spark.read.parquet(f"{store}/{versions[-1]}/made_from").first()["marks"] == marks:
        return MS.load_model(spark, f"{store}/{versions[-1]}/model").combined()
    saved = MS.model_from_saved(wc.select("label", "word", "word_count"), cc)
    merged = M.merge_models(saved, M.fit(train.select("label", decode_utf8("content").alias("text"))))
    number = int(versions[-1].split("-")[1]) + 1 if versions else 1
    folder = f"{store}/version-{number:06d}"
    MS.save_model(merged, f"{folder}/model")
    spark.createDataFrame([(marks,)], "marks string").write.mode("overwrite").parquet(f"{folder}/made_from")
    _commit(spark, folder)
    return MS.load_model(spark, f"{folder}/model").combined()
