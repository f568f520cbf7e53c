"""The train-classify-evaluate workflow, stored and unstored."""

from __future__ import annotations

import os

from tallybayes.plans import folders
from tallybayes.plans.workflow import train_and_evaluate
from tests.fixtures import frames


def test_stored_and_unstored_runs_agree(spark, scratch):
    train, test = frames(spark)
    p1, m1 = train_and_evaluate(train, test, keys=("doc_id", "label"))
    p2, m2 = train_and_evaluate(train, test, out=os.path.join(scratch, "run"), keys=("doc_id", "label"))
    assert sorted(map(tuple, p1.collect())) == sorted(map(tuple, p2.select(*p1.columns).collect()))
    assert sorted(map(str, m1.collect())) == sorted(map(str, m2.select(*m1.columns).collect()))
    assert {r.label: r.tp for r in m2.where("scope = 'class'").collect()} == {"A": 2, "B": 1}


def test_many_small_files_are_read_by_few_tasks(spark, scratch):
    for split, n in (("train", 300), ("test", 1)):
        os.makedirs(f"{scratch}/{split}/A")
        for i in range(n):
            with open(f"{scratch}/{split}/A/{i}", "w") as f:
                f.write(f"made up {i}")
    docs = folders.read_folders(spark, {s: f"{scratch}/{s}" for s in ("train", "test")})
    assert docs.count() == 301 and len(docs.inputFiles()) <= 6
