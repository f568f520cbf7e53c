"""Run one job over a folder of input tables.

    python -m tallybayes JOB TABLES_DIR [--out PATH] [--show N] [--master URL]
    python -m tallybayes --train DIR --test DIR --out DIR

Without ``--out`` the first rows are printed; with it the result is written
as Parquet, replacing what was there. ``python -m tallybayes --list`` names
every job. The second form trains on one folder of text files, tests on another
(one subfolder per class each), and stores corpora, model, predictions and metrics.
"""

from __future__ import annotations

import argparse
import sys

from tallybayes.plans.catalog import JOB_NAMES, job
from tallybayes.plans.folders import train_and_evaluate_folders
from tallybayes.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tallybayes", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--train", help="folder of training files, one subfolder per class")
    parser.add_argument("--test", help="folder of test files, one subfolder per class")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(JOB_NAMES))
        return 0
    from_folders = bool(args.train and args.test and args.out)
    if not from_folders and not (args.job and args.tables_dir):
        parser.error("give a job name and a tables folder, or all of --train, --test and --out")
    spark = build_session(args.master) if args.master else build_session()
    if from_folders:
        train_and_evaluate_folders(spark, args.train, args.test, args.out).orderBy("scope", "label").show(args.show, truncate=60)
        spark.stop()
        return 0
    result = job(args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
