"""Multinomial naive Bayes text classification as composable Spark DataFrame jobs.

The package reads labelled documents from tables, file listings or packed
key/value corpora, reduces text to words, trains a count model stored as
ordinary tables, scores and classifies documents, and evaluates predictions
with per-class, micro and macro precision, recall and F1.

Modules:

* ``functions``  column expressions (UTF-8 repair, token and word tests, keys)
* ``sources``    readers and writers for corpora, models and predictions
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      end-to-end jobs over a folder of input tables
* ``streaming``  Structured Streaming versions of ingestion and classification
"""

from tallybayes.operators.model import NaiveBayesModel, fit

__all__ = ["NaiveBayesModel", "fit"]
