"""Cross-validation and self-training compared with plain Python versions. All documents are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tallybayes.operators import evaluation as E
from tallybayes.operators import self_training, validation

WORDS = {"A": "red blue green sky".split(), "B": "sky sea sand green".split(), "C": "sand rock red iron".split()}


def documents(n, seed, unlabelled=0.2):
    r = random.Random(seed)
    rows = []
    for i in range(n):
        label = r.choice("AAABBC")
        text = " ".join(r.choice(WORDS[label] + ["moon"]) for _ in range(r.randint(0, 6)))
        rows.append((i, None if r.random() < unlabelled else label, text or None))
    return rows


def plain_predictions(train, test, laplace=False):
    """The best class of each test text by the textbook formula."""
    docs, counts = Counter(), defaultdict(Counter)
    for label, text in train:
        docs[label] += 1
        counts[label].update((text or "").split())
    vocabulary = len(set().union(*counts.values())) if counts else 0
    totals = {c: sum(n.values()) for c, n in counts.items()}
    found = []
    for text in test:
        scores = {}
        for c in sorted(c for c in totals if totals[c]):
            below = totals[c] + (vocabulary if laplace else 0)
            scores[c] = math.log10(docs[c] / sum(docs.values())) + sum(math.log10((counts[c][w] + 1) / below) for w in (text or "").split())
        best = max(scores.values(), default=0)
        found.append(min((c for c, s in scores.items() if s >= best - 1e-9 * abs(best)), default=None))
    return found


def test_more_documents_are_joined_in_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(validation, "WORDS_PER_TASK", 20)
    tasks = []
    for n in (20, 200):
        docs = spark.createDataFrame([(i, "AB"[i % 2], "red blue sky", i % 5) for i in range(n)], "doc_id long, label string, text string, fold int")
        validation.cross_validate(docs, ["doc_id"], 5).explain()
        tasks.append({int(x) for x in re.findall(r"hashpartitioning\(fold#\d+, word#\d+, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)})
    assert tasks == [{1 + (3 + 1) * 20 // 20}, {1 + (3 + 1) * 200 // 20}]  # three words and one mark a document


def test_folds_equal_separate_trainings(spark):
    rows = documents(120, 1)
    docs = spark.createDataFrame([(i, label, text, i % 5) for i, label, text in rows], "doc_id long, label string, text string, fold int")
    predictions = validation.cross_validate(docs, ["doc_id"], 5)
    expected = {}
    for fold in range(5):
        train = [(label, text) for i, label, text in rows if label and i % 5 != fold]
        held_out = [(i, text) for i, label, text in rows if label and i % 5 == fold]
        expected |= dict(zip([i for i, _ in held_out], plain_predictions(train, [t for _, t in held_out]), strict=True))
    assert {r.doc_id: r.predicted for r in predictions.collect()} == expected
    report = {(r.fold, r.scope, r.label): r for r in E.fold_report(predictions).collect()}
    for label in "ABC":
        together = report[None, "class", label]
        assert together.tp == sum(report[f, "class", label].tp for f in range(5) if (f, "class", label) in report)
        assert together.tp + together.fn == sum(x == label for _, x, _ in rows)


def test_a_class_of_one_fold_is_never_predicted_there(spark):
    rows = [(i, "A", "red", i % 2) for i in range(6)] + [(6, "B", "sea", 0), (8, "B", "sea", 0)]
    found = validation.cross_validate(spark.createDataFrame(rows, "doc_id long, label string, text string, fold int"), ["doc_id"], 2)
    assert {r.predicted for r in found.where("fold = 0").collect()} == {"A"}


@pytest.mark.parametrize("seed", [2, 3])
def test_self_training_equals_a_plain_loop(spark, seed):
    rows = documents(80, seed, unlabelled=0.7)
    known = [(label, text) for _, label, text in rows if label]
    asked = [(i, text) for i, label, text in rows if not label]
    texts = [t for _, t in asked]
    first = last = plain_predictions(known, texts, laplace=True)
    for _ in range(self_training.MOST_ROUNDS):
        now = plain_predictions(known + list(zip(last, texts, strict=True)), texts, laplace=True)
        last, before = now, last
        if now == before:
            break
    found = {r[0]: (r[1], r[2]) for r in self_training.self_train(spark.createDataFrame(rows, "doc_id long, label string, text string")).collect()}
    assert found == {i: pair for (i, _), pair in zip(asked, zip(first, last, strict=True), strict=True)}


def test_self_training_without_any_labelled_word(spark):
    rows = spark.createDataFrame([(1, "A", ""), (2, None, "red")], "doc_id long, label string, text string")
    assert [tuple(r) for r in self_training.self_train(rows).collect()] == [(2, None, None)]


def test_cross_validation_holds_no_table_of_words_per_document(spark):
    rows = [(i, i % 2, label, text) for i, label, text in documents(20, 3)]
    found = validation.cross_validate(spark.createDataFrame(rows, "doc_id long, fold int, label string, text string"), ["doc_id"], 2)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [doc_id#" in line and "word#" in line.split("]")[0]]
