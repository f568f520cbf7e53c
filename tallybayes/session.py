"""Session settings, the shared work folder, and lineage cuts.

Jobs that store tables or cut lineage write under the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh temporary folder; on a cluster the setting is required,
because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library should run with: adaptive
# execution (runtime broadcast choice, partition coalescing and skew-join
# splitting) and UTC timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.showConsoleProgress": "false",
}

_local_dirs: dict[str, str] = {}


def build_session(master: str = "local[*]", app: str = "tallybayes", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    b = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context). A local session without one gets a new temporary folder,
    which also becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for checkpoints and outputs"
        )
    app = sc.applicationId
    if app not in _local_dirs:
        _local_dirs[app] = tempfile.mkdtemp(prefix="tallybayes-")
        sc.setCheckpointDir(_local_dirs[app])
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's stored tables under the work folder."""
    return "/".join([work_dir(spark), "tallybayes", *parts])


def input_job_dir(spark: SparkSession, job: str, inputs: str, version: int = 1) -> str:
    """A folder for a job's kept state (stream checkpoints, versioned tables), specific to one input location.

    ``version`` is the version of the state's format. A job raises it when a
    change makes its earlier state unreadable or wrong, and then starts anew;
    any other change of the code keeps the state.
    """
    key = hashlib.sha1(inputs.encode("utf-8")).hexdigest()[:12]
    return job_dir(spark, job, f"{key}-v{version}")


def output_path(spark: SparkSession, job: str, inputs: str, name: str) -> str:
    """Where a job stores one of its output tables for a given input location."""
    return f"{input_job_dir(spark, job, inputs)}/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the reliable checkpoint folder and cut its lineage.

    The checkpoint folder is the shared one named by ``spark.checkpoint.dir``,
    so a lost executor does not send later stages back to the input.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
