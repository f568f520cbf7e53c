"""Text expressions: byte decoding, whitespace tokens and the word test.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six separator characters: space, tab, LF, VT, FF, CR. Nothing else
# (no-break space, U+0085, U+2028) splits a token.
SEPARATOR_CLASS = "[ \\t\\n\\u000B\\f\\r]"
SEPARATOR_RUN = SEPARATOR_CLASS + "+"

# A word is a whole token of two or more ASCII letters. \A and \z anchor
# at the true ends, so a trailing U+2028 or U+0085 is not forgiven.
WORD_PATTERN = "\\A[A-Za-z]{2,}\\z"

# A whole token of two or more ASCII letters, found directly in the text: the
# letters must be preceded by a separator or the start and followed by a
# separator or the end, so no piece of a longer token ever matches.
WORD_TOKEN_PATTERN = "(?<![^ \\t\\n\\u000B\\f\\r])[A-Za-z]{2,}(?![^ \\t\\n\\u000B\\f\\r])"

# Default stop words, matched exactly (case-sensitive).
DEFAULT_STOP_WORDS = ("A", "a", "the", "an", "in", "on", "and", "The", "As", "as", "AND")


def decode_utf8(content: Column | str) -> Column:
    """Binary to text as UTF-8; each maximal ill-formed byte sequence becomes U+FFFD.

    NULL stays NULL and empty bytes give an empty string.
    """
    c = F.col(content) if isinstance(content, str) else content
    return F.make_valid_utf8(c.cast("string"))


def is_valid_utf8(content: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8."""
    c = F.col(content) if isinstance(content, str) else content
    return F.is_valid_utf8(c.cast("string"))


# The separators other than space, mapped to space before splitting.
OTHER_SEPARATORS = "\t\n\u000B\f\r"


def split_tokens(text: Column | str) -> Column:
    """Array of separator-delimited pieces; may hold empty strings.

    The five other separators are first translated to a space, so the split
    is on a single character (a fast path that compiles no pattern). Callers
    drop the empty pieces after exploding, which keeps the filter in
    generated code instead of a lambda.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.split(F.translate(t, OTHER_SEPARATORS, " " * len(OTHER_SEPARATORS)), " ")


def word_tokens(text: Column | str) -> Column:
    """Array of the text's letters-only tokens, in order, repeats kept (NULL for NULL text).

    One regular-expression pass over the text; tokens that are not words are
    never materialized, which makes this cheaper than splitting and testing
    every token.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(t, F.lit(WORD_TOKEN_PATTERN), 0)


def is_word(token: Column | str) -> Column:
    """True when the token consists only of two or more ASCII letters."""
    t = F.col(token) if isinstance(token, str) else token
    return t.rlike(WORD_PATTERN)


def is_stop_word(token: Column | str, stop_words=DEFAULT_STOP_WORDS) -> Column:
    """Exact membership in a literal stop-word list."""
    t = F.col(token) if isinstance(token, str) else token
    words = [w for w in stop_words if w is not None]
    if not words:
        return F.lit(False)
    return t.isin(*words)


def compound_pieces(token: Column | str) -> Column:
    """Pieces of a token for compound splitting.

    A token with a dot splits on dots; otherwise one with a hyphen splits on
    hyphens; any other token stays whole.
    """
    t = F.col(token) if isinstance(token, str) else token
    return (
        F.when(t.contains("."), F.split(t, "\\.", -1))
        .when(t.contains("-"), F.split(t, "-", -1))
        .otherwise(F.array(t))
    )
