"""From text to tokens and classifier words.

A token is a maximal run of characters other than the six ASCII separators.
A word is a token made only of two or more ASCII letters that is not a stop
word; case and repeats are kept. With compound splitting on, a token holding
'.' is first cut at dots (else one holding '-' at hyphens) and the pieces are
tested instead.

All functions take the document columns to carry along (``keys``) and the
text column, and return plain DataFrames. Exploding and filtering are
narrow, so documents are never shuffled to be tokenized; only the optional
per-document counts group rows, and those aggregate partially before the
exchange.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybayes.functions import text as T


@dataclass(frozen=True)
class TextSettings:
    """How text becomes words; stored with a model so training and scoring agree."""

    stop_words: tuple[str, ...] = field(default=T.DEFAULT_STOP_WORDS)
    split_compounds: bool = False


DEFAULT_SETTINGS = TextSettings()


def _cols(keys: Sequence[str] | str) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _token_array(text_col: str) -> Column:
    return F.coalesce(T.split_tokens(text_col), F.array().cast("array<string>"))


def _word_array(text_col: str) -> Column:
    return F.coalesce(T.word_tokens(text_col), F.array().cast("array<string>"))


def tokenize(docs: DataFrame, keys: Sequence[str] | str, text_col: str = "text") -> DataFrame:
    """One row per token occurrence: keys + ``token``. NULL text has no tokens."""
    k = _cols(keys)
    return (
        docs.select(*k, F.explode(_token_array(text_col)).alias("token"))
        .where(F.col("token") != "")
    )


def token_counts(docs: DataFrame, keys: Sequence[str] | str, text_col: str = "text") -> DataFrame:
    """One row per (keys, token) with ``n`` occurrences."""
    k = _cols(keys)
    return tokenize(docs, k, text_col).groupBy(*k, "token").agg(F.count(F.lit(1)).alias("n"))


def _pieces(tokens: DataFrame, keys: list[str], settings: TextSettings, col: str) -> DataFrame:
    """Compound pieces when the settings ask for them; a NULL token stays one NULL row."""
    if not settings.split_compounds:
        return tokens
    return tokens.select(*keys, F.explode(T.compound_pieces(col)).alias(col))


def word_filter(col: str, settings: TextSettings = DEFAULT_SETTINGS) -> Column:
    """Predicate keeping classifier words (letters only, not a stop word)."""
    return T.is_word(col) & ~T.is_stop_word(col, settings.stop_words)


def keep_words(tokens: DataFrame, col: str = "token") -> DataFrame:
    """Token rows whose token consists only of two or more ASCII letters."""
    return tokens.where(T.is_word(col))


def drop_stop_words(tokens: DataFrame, stop_words=T.DEFAULT_STOP_WORDS, col: str = "token") -> DataFrame:
    """Token rows that are not stop words, matched exactly.

    ``stop_words`` is a list, or a DataFrame whose first column holds the
    words (then applied with an anti join sized at run time).
    """
    if isinstance(stop_words, DataFrame):
        stops = stop_words.select(F.col(stop_words.columns[0]).alias(col)).where(F.col(col).isNotNull()).distinct()
        return tokens.join(stops, on=col, how="left_anti")
    return tokens.where(~T.is_stop_word(col, stop_words))


def split_compounds(tokens: DataFrame, col: str = "token") -> DataFrame:
    """Token rows with dotted (else hyphenated) tokens replaced by their pieces."""
    others = [c for c in tokens.columns if c != col]
    return tokens.select(*others, F.explode(T.compound_pieces(col)).alias(col)).where(F.col(col) != "")


def words(
    docs: DataFrame,
    keys: Sequence[str] | str,
    text_col: str = "text",
    settings: TextSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """One row per word occurrence: keys + ``word``.

    Without compound splitting the words are extracted from the text in one
    regular-expression pass; with it, tokens are split, cut into pieces and
    tested. Either way it is one narrow step with no shuffle.
    """
    k = _cols(keys)
    if not settings.split_compounds:
        toks = docs.select(*k, F.explode(_word_array(text_col)).alias("word"))
        return drop_stop_words(toks, settings.stop_words, "word")
    toks = docs.select(*k, F.explode(_token_array(text_col)).alias("word"))
    toks = split_compounds(toks, "word")
    return drop_stop_words(keep_words(toks, "word"), settings.stop_words, "word")


def words_with_stop_table(
    docs: DataFrame,
    keys: Sequence[str] | str,
    stop_words: DataFrame,
    text_col: str = "text",
    stop_col: str = "word",
) -> DataFrame:
    """Word occurrences with a stop list held in a table, matched exactly.

    The list is de-duplicated and applied with an anti join; Spark's adaptive
    execution broadcasts it when its measured size is small and shuffles
    otherwise, so a long list is no problem.
    """
    k = _cols(keys)
    toks = docs.select(*k, F.explode(_word_array(text_col)).alias("word"))
    return drop_stop_words(toks, stop_words.select(stop_col), "word").select(*k, "word")


def term_frequencies(word_rows: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """(keys, word, tf) from word occurrences."""
    k = _cols(keys)
    return word_rows.groupBy(*k, "word").agg(F.count(F.lit(1)).alias("tf"))


def document_lengths(
    docs: DataFrame,
    keys: Sequence[str] | str,
    text_col: str = "text",
    settings: TextSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Token and word occurrences per document, computed inside each row.

    Every document keeps its row (NULL or empty text gives 0 and 0) and no
    shuffle or join back is needed.
    """
    k = _cols(keys)
    arr = _token_array(text_col)
    stops = [w for w in settings.stop_words if w is not None]

    def keep(x: Column) -> Column:
        cond = x.rlike(T.WORD_PATTERN)
        if stops:
            cond = cond & ~x.isin(*stops)
        return cond

    pieces = arr
    if settings.split_compounds:
        pieces = F.flatten(F.transform(arr, lambda x: T.compound_pieces(x)))
    return docs.select(
        *k,
        F.size(F.filter(arr, lambda x: x != "")).cast("bigint").alias("tokens"),
        F.size(F.filter(pieces, keep)).cast("bigint").alias("words"),
    )


def rejected_tokens(
    docs: DataFrame,
    label_col: str = "label",
    text_col: str = "text",
    settings: TextSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tokens the word filters drop, per label, with the reason and count.

    Reason is 'pattern' for a token that is not letters-only, else
    'stop_word'. Kept words are not reported.
    """
    toks = tokenize(docs, [label_col], text_col)
    reason = F.when(~T.is_word("token"), F.lit("pattern")).when(
        T.is_stop_word("token", settings.stop_words), F.lit("stop_word")
    )
    return (
        toks.select(F.col(label_col).alias("label"), "token", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("label", "token", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
