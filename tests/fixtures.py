"""Small hand-checkable inputs built by the tests."""

from __future__ import annotations

# Three training documents of two classes, and five test documents each
# showing one rule (repeats, unseen words, the unknown-word effect, prior-only
# scoring, prior against likelihood).
TRAIN_ROWS = [("a1", "A", "red red blue"), ("a2", "A", "the red green"), ("b1", "B", "blue sky")]
TEST_ROWS = [
    ("t1", "A", "red red"),
    ("t2", "B", "sky"),
    ("t3", "A", "moon"),
    ("t4", "B", "42 the x"),
    ("t5", "A", "green"),
]
EXPECTED_SCORES = {
    "t1": {"A": -0.369911, "B": -1.079181},
    "t2": {"A": -0.875061, "B": -0.477121},
    "t3": {"A": -0.875061, "B": -0.778151},
    "t4": {"A": -0.176091, "B": -0.477121},
    "t5": {"A": -0.574031, "B": -0.778151},
}
EXPECTED_PREDICTED = {"t1": "A", "t2": "B", "t3": "B", "t4": "A", "t5": "A"}
SCHEMA = "doc_id string, label string, text string"


def frames(spark):
    return spark.createDataFrame(TRAIN_ROWS, SCHEMA), spark.createDataFrame(TEST_ROWS, SCHEMA)
