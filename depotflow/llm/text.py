"""Column expressions on text that several corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run of ASCII white space; what stands between two runs is a word.
GAP = r"[\x20\x09-\x0D]+"


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def words(column: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    return F.filter(F.split(F.coalesce(column, F.lit("")), GAP), lambda word: word != "")
