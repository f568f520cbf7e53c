"""Every job of the library by name, for running jobs from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallybayes.plans import feed, file_corpus, handover, standard, stored, tuning
from tallybayes.streaming import corpus_stream, inbox

_MODULES = (standard, file_corpus, handover, stored, feed, tuning, corpus_stream, inbox)

# Job names in the order the README lists them.
JOB_NAMES = (
    "tokenize_documents", "document_words", "document_lengths", "custom_stop_words", "split_compound_words",
    "rejected_tokens", "class_doc_counts", "class_word_counts", "class_token_totals", "class_priors",
    "word_likelihoods", "unseen_likelihoods", "model_summary", "candidate_pairs", "word_evidence",
    "score_documents", "best_class", "laplace_classify", "classify_class_subset", "score_margins",
    "compare_smoothing", "confusion_counts", "confusion_matrix", "class_metrics", "micro_metrics",
    "macro_metrics", "evaluation_report", "quality_classify_evaluate", "toxic_classify_evaluate",
    "split_corpus", "lang_corpus_census", "top_class_words", "misclassified_documents",
    "decode_documents", "ingest_corpus", "quarantine_corpus_entries", "read_corpus_keep_empty",
    "corpus_census", "train_model", "save_and_reload_model", "approx_class_vocabulary",
    "classify_test_corpus", "train_and_evaluate", "export_model_sequence", "export_predictions_sequence",
    "export_corpus_sequence", "read_packed_corpus", "train_from_packed_corpus", "evaluate_on_packed_corpus",
    "read_prediction_runs", "latest_predictions", "evaluate_prediction_runs", "evaluate_latest_predictions",
    "read_saved_word_counts", "read_saved_class_counts", "validate_saved_model", "classify_with_saved_model",
    "update_saved_model", "ingest_corpus_stream", "classify_inbox_stream", "evaluate_inbox_stream",
    "train_inbox_stream", "online_train_and_classify", "class_trend_stream", "compact_feed_counts",
    "cross_validate", "self_train_inbox", "hand_over_sequence_files", "class_word_drift", "promote_better_model",
    "prediction_run_changes", "route_inbox", "find_mislabelled_files", "shrink_vocabulary", "choose_training_settings",
)


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function ``name(spark, tables_dir)``."""
    if name not in JOB_NAMES:
        raise KeyError(f"unknown job {name!r}")
    for module in _MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)
