"""Column expressions for text records: UTF-8 repair, lowercasing, tokenizing.

All expressions are built-in Spark functions, so they run inside the JVM and
stay in whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word character is Unicode Alphabetic, a mark, a decimal digit, connector
# punctuation, or a join control (U+200C, U+200D). Java's \w under the
# UNICODE_CHARACTER_CLASS flag, written (?U), is exactly that class.
WORD_RUN = r"(?U)\w+"
STARTS_WITH_WORD_CHAR = r"^(?U)\w"
HAS_WORD_CHAR = r"(?U)\w"


def decode_utf8(col: Column | str) -> Column:
    """Bytes to text, each maximal ill-formed UTF-8 sequence becoming U+FFFD.

    A null stays null and valid input round-trips unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def lower_text(col: Column | str) -> Column:
    """Unicode full lowercase mapping without a locale.

    'İ' becomes 'i' plus U+0307 and a word-final 'Σ' becomes 'ς'.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)


def tokens_of_lowered(lowered: Column | str) -> Column:
    """Word tokens of text that is already lowercased, as an array column.

    Tokens are the maximal runs of word characters. Splitting on runs of
    non-word characters keeps one leading empty token when the text starts with
    a non-word character and still holds a word, and gives a single empty token
    for empty text; text with no word character gives no token, null gives null.
    Only one of the two branches runs per row, so the regex scan runs once.
    """
    low = F.col(lowered) if isinstance(lowered, str) else lowered
    words = F.regexp_extract_all(low, F.lit(WORD_RUN), 0)
    leading_empty = (low == F.lit("")) | (~low.rlike(STARTS_WITH_WORD_CHAR) & low.rlike(HAS_WORD_CHAR))
    return F.when(leading_empty, F.concat(F.array(F.lit("")), words)).otherwise(words)


def word_tokens(col: Column | str) -> Column:
    """Lowercase text and split it into word tokens (see :func:`tokens_of_lowered`)."""
    return tokens_of_lowered(lower_text(col))


def with_tokens(df: DataFrame, text_col: str, keep=(), name: str = "tokens") -> DataFrame:
    """``df``'s ``keep`` columns plus the token array of ``text_col``.

    The text is lowercased once in its own projection (Catalyst does not merge
    a non-trivial expression into a consumer that uses it several times), and
    the token array is built in a code-generated projection, so only a plain
    ``explode`` of a column is left for the generator.
    """
    lowered = df.select(*keep, lower_text(text_col).alias("__lowered"))
    return lowered.select(*keep, tokens_of_lowered("__lowered").alias(name))
