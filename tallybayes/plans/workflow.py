"""The whole train-classify-evaluate workflow over any labelled document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallybayes.operators import evaluation as E
from tallybayes.operators import model as M
from tallybayes.operators import scoring as S
from tallybayes.operators.tokens import DEFAULT_SETTINGS, TextSettings
from tallybayes.sources import model_store as MS


def train_and_evaluate(
    train: DataFrame,
    test: DataFrame,
    out: str | None = None,
    keys: tuple[str, ...] = ("label", "doc_id"),
    label_col: str = "label",
    text_col: str = "text",
    settings: TextSettings = DEFAULT_SETTINGS,
    smoothing: str = "add_one",
) -> tuple[DataFrame, DataFrame]:
    """Train on ``train``, classify ``test`` and evaluate: returns (predictions, metrics).

    With ``out`` the model, predictions and metrics are stored under it
    (``model``, ``predictions``, ``metrics``), replacing earlier output, and
    each stage reads what the previous one stored; without it the model is
    checkpointed and the results are returned as plans.
    """
    spark = train.sparkSession
    model = M.fit(train, label_col, text_col, settings, smoothing)
    if out is None:
        model = model.materialize()
        preds = S.classify(test, model, list(keys), text_col)
        return preds, E.evaluation_report(preds, label_col)
    base = out.rstrip("/")
    MS.save_model(model, f"{base}/model")
    model = MS.load_model(spark, f"{base}/model")
    S.classify(test, model, list(keys), text_col).write.mode("overwrite").parquet(f"{base}/predictions")
    preds = spark.read.parquet(f"{base}/predictions")
    E.evaluation_report(preds, label_col).write.mode("overwrite").parquet(f"{base}/metrics")
    return preds, spark.read.parquet(f"{base}/metrics")
