"""Two tokenizers that split text into lowercase words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyalmanac.functions.strings import WHITESPACE_CHARS

# Delimiters shared by both tokenizers: the 32 ASCII punctuation marks, space, tab, CR and LF.
PLAIN_SEPARATORS = r"\p{Punct} \t\r\n"


def _lowercase_per_word(text: Column) -> Column:
    """Lowercase the text as if each word were converted independently.

    Only capital sigma depends on the following characters, and its casing rule skips over some punctuation marks.
    """
    return F.lower(
        F.when(text.contains("Σ"), F.regexp_replace(text, r"\p{Punct}", " ")).otherwise(
            text
        )
    )


def tokenize_words(text: Column) -> Column:
    """Tokenize on ASCII punctuation and any whitespace. The first and last tokens may be empty."""
    return F.split(_lowercase_per_word(text), rf"[\p{{Punct}}{WHITESPACE_CHARS}]+")


def tokenize_plain_words(text: Column) -> Column:
    """Tokenize on ``PLAIN_SEPARATORS`` to match the spelling of lexicon entries. Tokens may be blank.

    Other whitespace, such as a no-break space, stays inside the token.
    """
    return F.split(_lowercase_per_word(text), f"[{PLAIN_SEPARATORS}]+")


def distinct_plain_words(text: Column) -> Column:
    """Return the distinct tokens from :func:`tokenize_plain_words`."""
    return F.array_distinct(tokenize_plain_words(text))
