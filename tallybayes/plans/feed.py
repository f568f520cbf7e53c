"""Jobs over the whole feed of arriving documents as it is now, without a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.operators import routing
from tallybayes.operators.self_training import self_train
from tallybayes.plans import file_corpus as FC
from tallybayes.session import output_path
from tallybayes.sources.tables import read_table
from tallybayes.streaming.inbox import first_deliveries


def self_train_inbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(msg_id, first_predicted, predicted) for every message without a label, by learning from the labelled ones and from itself."""
    messages = first_deliveries(read_table(spark, tables_dir, "inbox_docs"))
    return self_train(messages, "msg_id", text_col="body")


def route_inbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(msg_id, predicted, margin, threshold, automatic): which messages can be filed without a person.

    The file corpus trains the model, and its test documents say how large a
    lead each class needs. The thresholds are stored, and so are the messages:
    those to file (``automatic=true``) apart from those to review (``automatic=false``).
    """
    out = lambda name: output_path(spark, "route_inbox", tables_dir, name)
    model = FC.trained(spark, tables_dir).with_smoothing("laplace")
    test = FC.corpus(spark, tables_dir).where("split = 'test'")
    judged = routing.with_margins(test, model, ["label", "doc_id"])
    routing.class_thresholds(judged).write.mode("overwrite").parquet(out("thresholds"))
    messages = first_deliveries(read_table(spark, tables_dir, "inbox_docs"))
    routed = routing.route(routing.with_margins(messages, model, ["msg_id"], "body"), spark.read.parquet(out("thresholds")))
    routed.write.mode("overwrite").partitionBy("automatic").parquet(out("messages"))
    return spark.read.parquet(out("messages")).select(
        "msg_id", "predicted", "margin", "threshold", F.col("automatic").cast("boolean").alias("automatic")
    )
