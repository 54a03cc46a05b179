"""Splitting text into lines and words, and the (word,count) record text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(line) -> Column:
    """Pieces of a line between single blanks (U+0020), as Java's ``String.split(" ")`` gives them:
    empty pieces at the end are dropped, the others kept; an empty line gives one empty word and a
    line of blanks only gives none. Tabs, CR and punctuation belong to the words."""
    col = _as_col(line)
    stripped = F.rtrim(col, F.lit(" "))
    return (F.when(col == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def split_lines(text) -> Column:
    """Lines of a text split on '\\n': an empty text gives one empty line, a final line break a last
    empty line; null text gives null (no line). Spark's split of '' is an empty array, hence the
    first branch."""
    col = _as_col(text)
    return F.when(col == F.lit(""), F.array(F.lit(""))).otherwise(F.split(col, "\n", -1))


def count_record(word, cnt) -> Column:
    """'(' + word + ',' + cnt + ')', the text the word count writes to its topic."""
    return F.concat(F.lit("("), _as_col(word), F.lit(","), _as_col(cnt).cast("string"), F.lit(")"))
