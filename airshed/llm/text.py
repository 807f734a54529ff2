"""Column expressions on texts and their words, all of built-in functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"\S+"
# A term is a run of anything but ASCII white space, punctuation and control characters.
TERM_PATTERN = r"[\p{Alnum}\P{ASCII}]+"


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, which means the same in every locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def lower_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """The array of a text's words in lower case; null has none."""
    return F.regexp_extract_all(ascii_lower(null_to_empty(text)), F.lit(pattern), 0)


def count_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(pattern)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
