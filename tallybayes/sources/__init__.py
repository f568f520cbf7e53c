"""Readers and writers: file corpora, packed key/value corpora, models and predictions."""
