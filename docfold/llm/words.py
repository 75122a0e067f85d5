"""What the corpus operators mean by a word: a maximal run of anything but ASCII white space.

``bytes.split``, ``bytes.strip`` and ``bytes.lower`` follow the same rule (white
space is space, tab, line feed, vertical tab, form feed and carriage return;
only A-Z have a lower case), so Python and SQL expressions agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words of a text column; 0 for null."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column, F.lit(WORD)), F.lit(0)).cast("long")
