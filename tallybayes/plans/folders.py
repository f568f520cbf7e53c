"""Training and evaluating straight from two folders of text files, one subfolder per class."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallybayes.plans import workflow
from tallybayes.session import job_dir
from tallybayes.sources import corpus as C


#: What opening a file counts as when files are dealt to tasks. Spark's default of 4 MB gives a task only 32 small files.
OPEN_COST = "64k"


def read_folders(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """(split, label, doc_id, text) of the class folders of every split, stored as a table so that each file is opened once."""
    reader = spark.newSession()  # the setting holds for these files only
    reader.conf.set("spark.sql.files.openCostInBytes", OPEN_COST)
    train, test = (C.read_class_folders(reader, folder, split) for split, folder in folders.items())
    path = job_dir(spark, "steps", uuid.uuid4().hex)
    train.unionByName(test).write.parquet(path)
    return spark.read.parquet(path)


def train_and_evaluate_folders(spark: SparkSession, train_dir: str, test_dir: str, out: str) -> DataFrame:
    """The evaluation report of a model trained on one folder and tested on another.

    Under ``out`` the packed corpora (``corpus``), the model, the predictions
    and the metrics are stored, replacing earlier output. Each stage reads what
    the one before it stored, so a failure stops the job with the stage's error.
    """
    packed = f"{out.rstrip('/')}/corpus"
    folders = {"train": train_dir, "test": test_dir}
    C.write_packed(read_folders(spark, folders), packed)
    train, test = (C.read_packed_split(spark, packed, split) for split in folders)
    _, metrics = workflow.train_and_evaluate(train, test, out=out)
    return metrics
