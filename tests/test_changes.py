"""Word drift, run changes and model promotion on hand-checked rows. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
from fractions import Fraction

from pyspark.sql import functions as F

from tallybayes.operators import drift, ranking, routing
from tallybayes.operators import model as M
from tallybayes.plans import stored
from tallybayes.sources import model_store as MS
from tests.fixtures import frames

COUNTS = "label string, word string, word_count long"


def test_ranks_of_a_group_that_holds_most_rows(spark):
    r = random.Random(1)
    rows = [(r.choice("AAAAAAB"), r.randrange(50), f"w{i}") for i in range(3000)]
    frame = spark.createDataFrame(rows, "label string, size int, word string").repartition(7)
    found = {(x.label, x.word): x.rank for x in ranking.rank_within(frame, "label", [F.desc("size"), F.asc("word")]).collect()}
    for label in "AB":
        ordered = sorted((x for x in rows if x[0] == label), key=lambda x: (-x[1], x[2]))
        assert [found[label, w] for _, _, w in ordered] == list(range(1, len(ordered) + 1))


def test_thresholds_equal_their_definition(spark):
    r = random.Random(5)
    rows = [(r.choice("AAAB"), r.choice("AAAAB"), r.choice([None, *range(30)])) for _ in range(800)]
    rows = [(p if m and r.random() < m / 20 else x, p, None if m is None else float(m)) for x, p, m in rows]
    judged = spark.createDataFrame(rows + [("A", "C", 1.0)], "label string, predicted string, margin double").repartition(6)
    expected = {}
    for c in "AB":
        of_class = [(m, x == p) for x, p, m in rows if p == c and m is not None]
        enough = [m for m, _ in of_class if sum(ok for n, ok in of_class if n >= m) * 100 >= 95 * sum(n >= m for n, _ in of_class)]
        expected |= {c: min(enough)} if enough else {}
    found = routing.class_thresholds(judged)
    assert {x.predicted: x.threshold for x in found.collect()} == expected and expected
    asked = spark.createDataFrame([(1, "A", 29.0), (2, "A", -1.0), (3, "C", 99.0), (4, "A", None)], "id long, predicted string, margin double")
    assert {x.id: x.automatic for x in routing.route(asked, found).collect()} == {1: True, 2: False, 3: False, 4: False}


def test_drift_ranks_by_exact_fractions(spark):
    r = random.Random(2)
    big = 10**17 + 1  # shares of such counts differ by less than a double can tell
    saved = {("A", f"w{i}"): r.randrange(1, 9) for i in range(40)} | {("A", "x"): big, ("A", "y"): big - 1, ("old", "a"): 3}
    new = {("A", f"w{i}"): r.randrange(1, 9) for i in range(20, 60)} | {("A", "x"): big - 1, ("A", "y"): big + 1, ("a", "b"): 1}
    frame = lambda counts: spark.createDataFrame([(*k, n) for k, n in counts.items()], COUNTS)
    found = {(x.label, x.word): x for x in drift.word_drift(frame(saved), frame(new)).collect()}
    assert set(found) == set(saved) | set(new)
    totals = [sum(n for (label, _), n in counts.items() if label == "A") for counts in (saved, new)]
    change = {w: Fraction(new.get(("A", w), 0), totals[1]) - Fraction(saved.get(("A", w), 0), totals[0]) for label, w in found if label == "A"}
    ordered = sorted(change, key=lambda w: (-abs(change[w]), w))
    assert [found["A", w].rank for w in ordered] == list(range(1, len(ordered) + 1))
    assert tuple(found["old", "a"])[2:] == (3, 0, 1.0, None, None, None)
    assert tuple(found["a", "b"])[2:] == (0, 1, None, 1.0, None, None)


def test_changes_skip_runs_without_the_document(spark):
    runs = {  # run: document -> predicted; every true label is A
        1: {"a": "A", "b": "A", "c": "B", "d": "B"},
        2: {"a": "A", "c": "C", "e": "A"},
        5: {"a": "B", "b": "B", "c": "A", "d": "B", "e": "a"},
    }
    rows = [(run, "A", doc, predicted) for run, found in runs.items() for doc, predicted in found.items()]
    changes = stored.run_changes(spark.createDataFrame(rows, "run_id long, label string, doc_id string, predicted string"))
    assert sorted(map(tuple, changes.collect())) == [
        (1, "A", 4, 4, 0, 0, 0, 0),
        (2, "A", 3, 1, 1, 0, 0, 1),
        (5, "A", 5, 0, 0, 1, 3, 1),
    ]


def test_only_a_better_model_is_stored(spark, scratch):
    train, test = frames(spark)
    path = os.path.join(scratch, "model")
    good = M.fit(train).materialize()
    poor = M.fit(spark.createDataFrame([("B", "red"), ("B", "blue"), ("Z", "sky sky moon")], "label string, text string")).materialize()
    MS.replace_model(poor, path)
    found = {r.model: (r.test_documents, r.correct, r.promoted) for r in stored.promote_better(path, good, test).collect()}
    assert found == {"saved": (5, 2, False), "new": (5, 3, True)}
    words = lambda m: sorted(map(tuple, m.combined().collect()))
    assert words(MS.load_model(spark, path)) == words(good)
    files = sorted(os.listdir(f"{path}/word_counts"))
    for challenger in (poor, good):  # a worse and an equal one change nothing
        found = {r.model: r.promoted for r in stored.promote_better(path, challenger, test).collect()}
        assert found == {"saved": True, "new": False} and sorted(os.listdir(f"{path}/word_counts")) == files
