"""Jobs over the shared ``documents`` table: language identification and its parts.

The standard task labels each document with its ``lang``. Documents whose id
ends in 0-6 (``doc_id % 10 < 7``) with a known language train the model;
all others are held out and classified, whatever their language (a NULL
label never affects a score). Every job takes the session and the folder
holding the input tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.operators import evaluation as E
from tallybayes.operators import model as M
from tallybayes.operators import scoring as S
from tallybayes.operators import tokens as TK
from tallybayes.operators import validation as V
from tallybayes.operators.sampling import split_census
from tallybayes.operators.sampling import split_corpus as stratified_split
from tallybayes.sources.tables import read_table

# Classes the restricted classification chooses among.
SUBSET_CLASSES = ("de", "en")
# Stop-word list (by list_id) used by the user-edited stop-word job.
CUSTOM_STOP_LIST = 2
# Parts of the documents that cross-validation holds out in turn.
FOLDS = 5
# Words reported per language by the most-telling-words report.
TOP_WORDS = 10


def is_train(id_col: str = "doc_id") -> Column:
    """The standard split: ids ending in 0-6 train, the rest are held out."""
    return F.col(id_col) % 10 < 7


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, label, text) with label = lang."""
    return read_table(spark, tables_dir, "documents").select(
        "doc_id", F.col("lang").alias("label"), "text"
    )


def training_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents(spark, tables_dir).where(is_train() & F.col("label").isNotNull())


def test_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents(spark, tables_dir).where(~is_train())


def trained_model(spark: SparkSession, tables_dir: str, smoothing: str = "add_one") -> M.NaiveBayesModel:
    """The standard model with its lineage cut, so that a job trains once."""
    return M.fit(training_documents(spark, tables_dir)).materialize().with_smoothing(smoothing)


# --- text -----------------------------------------------------------------


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, token, n): whitespace tokens of every document with their counts."""
    return TK.token_counts(documents(spark, tables_dir), ["doc_id"])


def document_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, word, tf): each document's bag of classifier words."""
    return TK.term_frequencies(TK.words(documents(spark, tables_dir), ["doc_id"]), ["doc_id"])


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, tokens, words) for every document, including those without words."""
    return TK.document_lengths(documents(spark, tables_dir), ["doc_id"])


def custom_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, word, tf) with the user-edited stop list 2 instead of the built-in one."""
    stops = read_table(spark, tables_dir, "stop_lists").where(F.col("list_id") == CUSTOM_STOP_LIST)
    occ = TK.words_with_stop_table(documents(spark, tables_dir), ["doc_id"], stops)
    return TK.term_frequencies(occ, ["doc_id"])


def split_compound_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, word, tf) with tokens joined by dots or hyphens split into their parts."""
    settings = TK.TextSettings(split_compounds=True)
    occ = TK.words(documents(spark, tables_dir), ["doc_id"], settings=settings)
    return TK.term_frequencies(occ, ["doc_id"])


def rejected_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, token, reason, n): what the word filters drop from the training documents."""
    return TK.rejected_tokens(training_documents(spark, tables_dir))


# --- model ----------------------------------------------------------------


def class_doc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, doc_count): training documents per class."""
    return M.class_doc_counts(training_documents(spark, tables_dir))


def class_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, word, word_count): word occurrences per class."""
    return M.class_word_counts(training_documents(spark, tables_dir))


def class_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, token_total): kept word occurrences per class."""
    return M.class_token_totals(M.class_word_counts(training_documents(spark, tables_dir)))


def class_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, doc_count, prior): unsmoothed class priors."""
    return M.class_priors(M.class_doc_counts(training_documents(spark, tables_dir)))


def word_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, word, word_count, token_total, likelihood) with likelihood (n + 1) / T."""
    return M.word_likelihoods(M.fit(training_documents(spark, tables_dir)))


def unseen_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, token_total, likelihood): 1 / T for words a class never saw."""
    return M.unseen_likelihoods(M.fit(training_documents(spark, tables_dir)))


def model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: documents, prior, word total, vocabulary, unseen likelihood, candidacy."""
    return M.model_summary(trained_model(spark, tables_dir))


# --- scoring --------------------------------------------------------------

_KEYS = ["doc_id", "label"]


def candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, label, candidate): each held-out document with each candidate class."""
    model = trained_model(spark, tables_dir)
    return S.candidate_pairs(test_documents(spark, tables_dir), model, _KEYS)


def word_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, label, candidate, word, tf, log_likelihood) per held-out document word and candidate."""
    model = trained_model(spark, tables_dir)
    return S.word_evidence(test_documents(spark, tables_dir), model, _KEYS).select(
        "doc_id", "label", "candidate", "word", "tf", "log_likelihood"
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, label, candidate, score): base-10 log scores of every held-out document."""
    model = trained_model(spark, tables_dir)
    return S.score_documents(test_documents(spark, tables_dir), model, _KEYS)


def predictions(spark: SparkSession, tables_dir: str, smoothing: str = "add_one", classes=None) -> DataFrame:
    """(doc_id, label, predicted, score) for the held-out documents."""
    model = trained_model(spark, tables_dir, smoothing)
    return S.classify(test_documents(spark, tables_dir), model, _KEYS, classes=classes).select(
        "doc_id", "label", "predicted", "score"
    )


def top_class_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, rank, word, word_count, log_ratio): the ten words that most set each language apart."""
    return M.top_class_words(trained_model(spark, tables_dir), TOP_WORDS)


def misclassified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, label, predicted, score, label_score, margin) for held-out documents predicted wrongly."""
    model = trained_model(spark, tables_dir)
    scores = S.document_scores(test_documents(spark, tables_dir), model, _KEYS)
    return S.misclassified(scores, _KEYS)


def best_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, label, predicted, score): the language predicted for each held-out document."""
    return predictions(spark, tables_dir)


def laplace_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`best_class` with Laplace-smoothed likelihoods (n + 1) / (T + V)."""
    return predictions(spark, tables_dir, smoothing="laplace")


def classify_class_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`best_class`, choosing only among 'de' and 'en' (priors not renormalised)."""
    return predictions(spark, tables_dir, classes=SUBSET_CLASSES)


def score_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, label, predicted, best_score, runner_up, second_score, gap) per held-out document."""
    model = trained_model(spark, tables_dir)
    scores = S.document_scores(test_documents(spark, tables_dir), model, _KEYS)
    return S.score_margins(scores, _KEYS)


def compare_smoothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, test_documents, correct_default, correct_laplace) per language.

    Both formulas share one pass over the text: the evidence sums are the
    same and only the per-class denominators differ.
    """
    model = trained_model(spark, tables_dir)
    test = test_documents(spark, tables_dir).where(F.col("label").isNotNull())
    per_doc = S.evidence_sums(test, model, _KEYS)
    both = S.apply_candidates(per_doc, S.candidates(model), _KEYS, out="s_default")
    both = S.apply_candidates(both, S.candidates(model.with_smoothing("laplace")), _KEYS, out="s_laplace")
    d_label, _ = S._best(F.col("s_default"))
    l_label, _ = S._best(F.col("s_laplace"))
    return (
        both.select("label", d_label.alias("p_default"), l_label.alias("p_laplace"))
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("test_documents"),
            F.count_if(F.col("p_default") == F.col("label")).alias("correct_default"),
            F.count_if(F.col("p_laplace") == F.col("label")).alias("correct_laplace"),
        )
    )


# --- evaluation -------------------------------------------------------------


def _confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.confusion_counts(predictions(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, predicted, n): held-out documents per (true, predicted) language pair."""
    return E.pair_counts(predictions(spark, tables_dir))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, tp, fn, fp, tn) per class over the held-out predictions."""
    return _confusion(spark, tables_dir)


def class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, precision, recall, f1) per class."""
    return E.class_metrics(_confusion(spark, tables_dir))


def micro_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of pooled counts with micro precision, recall and F1."""
    return E.micro_metrics(_confusion(spark, tables_dir))


def macro_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of unweighted mean precision, recall and F1."""
    return E.macro_metrics(_confusion(spark, tables_dir))


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class, micro and macro rows for the held-out predictions."""
    return E.evaluation_report(predictions(spark, tables_dir))


def _flag_report(spark: SparkSession, tables_dir: str, flag: str) -> DataFrame:
    labels = read_table(spark, tables_dir, "labels").where(F.col(flag).isNotNull())
    docs = read_table(spark, tables_dir, "documents").join(labels.select("doc_id", flag), "doc_id")
    corpus = docs.select("doc_id", F.col(flag).cast("string").alias("label"), "text")
    model = M.fit(corpus.where(is_train())).materialize()
    preds = S.classify(corpus.where(~is_train()), model, _KEYS)
    return E.evaluation_report(preds)


def quality_classify_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation report of a classifier for the quality flag ('0' or '1')."""
    return _flag_report(spark, tables_dir, "quality")


def toxic_classify_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluation report of a classifier for the toxic flag ('0' or '1')."""
    return _flag_report(spark, tables_dir, "toxic")


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(fold, scope, label, tp, fn, fp, tn, precision, recall, f1): five-fold cross-validation over all labelled documents.

    A document's fold is the remainder of its id by five; rows with a NULL fold cover all folds together.
    """
    docs = documents(spark, tables_dir).withColumn("fold", F.pmod("doc_id", F.lit(FOLDS)).cast("int"))
    return E.fold_report(V.cross_validate(docs, ["doc_id"], FOLDS))


# --- corpus preparation ---------------------------------------------------


def split_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, label, split): an exact, reproducible 70/30 split within each language."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.col("lang").alias("label"))
    return stratified_split(docs, "doc_id", "label", train_percent=70, seed=0)


def lang_corpus_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, train, test, total): documents per language in the standard split."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang")
    return split_census(docs, "lang", is_train())
