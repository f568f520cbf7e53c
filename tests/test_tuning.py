"""Leave-one-out judgement, word information and the settings search, compared with plain Python. All documents are made up."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tallybayes.operators import leave_one_out, model, settings_search, vocabulary

CLASSES = {"A": "red blue green sky".split(), "B": "sky sea sand green".split(), "a": "sand rock red iron".split()}
SCHEMA = "doc_id long, label string, text string"


def made_up(n, seed):
    """Documents whose words mostly fit their label; some are empty, some lie in the wrong class, and the first comes three times."""
    r = random.Random(seed)
    rows = []
    for i in range(n):
        label = r.choice("AABBa")
        words = CLASSES[r.choice("ABa") if r.random() < 0.2 else label]
        rows.append((i, label, " ".join(r.choice(words + [f"only{'x' * r.randint(1, 30)}"]) for _ in range(r.randint(0, 7))) or None))
    return rows + [(n, *rows[0][1:]), (n + 1, *rows[0][1:])]


def class_scores(train, text, laplace=True, ignored=frozenset()):
    """Score per class of a text under the textbook formula."""
    docs, counts = Counter(), defaultdict(Counter)
    for label, words in train:
        docs[label] += 1
        counts[label].update(w for w in (words or "").split() if w not in ignored)
    size = len(set().union(*counts.values())) if laplace and counts else 0
    words = [w for w in (text or "").split() if w not in ignored]
    below = {c: n.total() + size for c, n in counts.items() if n.total()}
    return {c: math.log10(docs[c] / docs.total()) + sum(math.log10((counts[c][w] + 1) / b) for w in words) for c, b in below.items()}


def best(scores):
    top = max(scores.values(), default=0)
    return min((c for c, s in scores.items() if s >= top - 1e-9 * abs(top)), default=None)


@pytest.mark.parametrize("seed", [1, 2])
def test_leaving_a_document_out_equals_a_separate_training(spark, seed):
    rows = [*made_up(60, seed), (900, "lonely", "red red"), (901, "empty", ""), (902, None, "red")]
    expected = {}
    for i, label, text in rows:
        scores = class_scores([(x, t) for j, x, t in rows if j != i and x], text)
        top = max(scores.values())
        own = scores.get(label)
        if label and text and (own is None or own < top - 1e-9 * abs(top)):
            expected[i] = (best(scores), top, own)
    scored = leave_one_out.leave_one_out_scores(spark.createDataFrame(rows, SCHEMA), ["doc_id"])
    found = {r.doc_id: tuple(r[1:]) for r in leave_one_out.suspected_labels(scored, ["doc_id"]).collect()}
    assert found.keys() == expected.keys() and found[900][2] is None
    for i, (suggested, top, own) in expected.items():
        assert found[i] == (suggested, pytest.approx(top), own if own is None else pytest.approx(own))


def test_a_single_document_is_not_judged(spark):
    scored = leave_one_out.leave_one_out_scores(spark.createDataFrame([(1, "A", "red")], SCHEMA), ["doc_id"])
    assert leave_one_out.suspected_labels(scored, ["doc_id"]).count() == 0


def plain_information(rows):
    """Mutual information in bits by its definition, over all four combinations of label and word."""
    n, labels = len(rows), Counter(label for _, label, _ in rows)
    found = {}
    for word in {w for *_, t in rows for w in (t or "").split()}:
        pairs = Counter((label, word in (t or "").split()) for _, label, t in rows)
        has = Counter(h for (_, h), m in pairs.items() for _ in range(m))
        found[word] = round(sum(m / n * math.log2(m * n / (labels[c] * has[h])) for (c, h), m in pairs.items()), vocabulary.DECIMALS)
    return found


def test_smaller_vocabularies_equal_plain_versions(spark):
    rows, asked = made_up(70, 3), made_up(40, 4)
    train, test = (spark.createDataFrame(r, SCHEMA) for r in (rows, asked))
    ranked = vocabulary.rank_words(vocabulary.word_information(train, ["doc_id"]))
    expected = plain_information(rows)
    order = sorted(expected, key=lambda w: (-expected[w], w))
    found = sorted(ranked.collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in found] == list(range(1, len(order) + 1))
    assert [r.word for r in found] == order
    assert [r.information for r in found] == pytest.approx([expected[w] for w in order], abs=1e-9)

    sizes = [1, 4, 1000, None]
    compared = vocabulary.compare_vocabularies(model.fit(train).materialize(), ranked, test, ["doc_id"], sizes)
    for row, size in zip(compared.collect(), sizes, strict=True):
        every = {w for *_, t in rows + asked for w in (t or "").split()}
        ignored = frozenset() if size is None else every - set(order[:size])
        right = sum(best(class_scores([r[1:] for r in rows], t, ignored=ignored)) == label for _, label, t in asked)
        assert tuple(row) == (size, min(size or len(order), len(order)), len(asked), right)


def test_settings_equal_separate_trainings(spark):
    rows, asked = made_up(50, 5), made_up(30, 6)
    lists = {1: (), 2: ("red", "sky"), 7: tuple(sorted({w for *_, t in rows for w in (t or "").split()}))}
    tried = settings_search.try_settings(*(spark.createDataFrame(r, SCHEMA) for r in (rows, asked)), ["doc_id"], lists).collect()
    assert len(tried) == 12
    for r in tried:  # no word has a dot or hyphen, so splitting compounds changes nothing
        train = [x[1:] for x in rows]
        right = sum(best(class_scores(train, t, r.smoothing == "laplace", frozenset(lists[r.list_id]))) == label for _, label, t in asked)
        assert (r.validated, r.correct) == (len(asked), right), r


def test_compounds_are_split_where_the_settings_say_so(spark):
    train = spark.createDataFrame([(1, "A", "red.blue"), (2, "B", "sea sea sea")], SCHEMA)
    asked = spark.createDataFrame([(3, "A", "blue-red")], SCHEMA)
    found = settings_search.try_settings(train, asked, ["doc_id"], {1: ()}).collect()
    assert {(r.split_compounds, r.smoothing): r.correct for r in found if r.smoothing == "laplace"} == {(False, "laplace"): 0, (True, "laplace"): 1}


def test_stop_lists_share_the_join_with_the_weights(spark, monkeypatch):
    made, weigh = [], settings_search.S.weights_by_word
    monkeypatch.setattr(settings_search.S, "weights_by_word", lambda *args: made.append(1) or weigh(*args))
    train, newest = (spark.createDataFrame(made_up(10, seed), SCHEMA) for seed in (5, 6))
    tried = settings_search.try_settings(train, newest, ["doc_id"], {1: [], 2: ["red"], 3: ["sky"]})
    assert tried.count() == 12 and len(made) == 2
