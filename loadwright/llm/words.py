"""Native expressions for splitting text into words."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII letters and digits, and every character outside ASCII.
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case. NULL gives ''."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def word_array(text: Column) -> Column:
    """The lower-cased alphanumeric words of a text, in order."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(ALPHANUMERIC), F.lit(0))
