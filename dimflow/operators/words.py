"""Word counts over text lines: words with their place, totals, running counts and the records the
count writes to its topic.

Totals are a grouped count; the partial aggregate on each map task keeps a very frequent word from
piling up in one task. Running counts cannot be a plain window partitioned by word, since a word
that makes up a third of all text would be sorted by one task. They are computed per arrival block
instead: occurrences are numbered inside (word, block), block totals are summed per word over
earlier blocks (one row per word and block), and the two are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.text import count_record, split_lines, split_words

# Target number of arrival blocks for running counts.
DEFAULT_BLOCKS = 64


def words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per word of every line: seq, position (from 0), word."""
    return lines.select("seq", F.posexplode(split_words(line_col)).alias("position", "word")).select(
        "seq", F.col("position").cast("int").alias("position"), "word")


def word_count(word_rows: DataFrame) -> DataFrame:
    """Occurrences per distinct word: word, cnt."""
    return word_rows.groupBy("word").agg(F.count(F.lit(1)).cast("int").alias("cnt"))


def seq_blocks(df: DataFrame, blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """Add ``block``: the seq range of equal width (out of ``blocks``) the row falls in. The range
    comes from one small aggregate."""
    bounds = df.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return df.withColumn("block", F.lit(0).cast("long"))
    width = max(1, (hi - lo) // blocks + 1)
    return df.withColumn("block", F.floor((F.col("seq") - F.lit(lo)) / F.lit(width)).cast("long"))


def word_count_running(word_rows: DataFrame, blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """For every occurrence, in (seq, position) order, how often its word has occurred so far:
    seq, position, word, cnt."""
    blocked = seq_blocks(word_rows, blocks)
    in_block = Window.partitionBy("word", "block").orderBy("seq", "position")
    numbered = blocked.withColumn("in_block", F.row_number().over(in_block))
    totals = numbered.groupBy("word", "block").agg(F.max("in_block").alias("block_cnt"))
    earlier = (Window.partitionBy("word").orderBy("block")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("word", "block",
                            F.coalesce(F.sum("block_cnt").over(earlier), F.lit(0)).alias("before"))
    return (numbered.join(offsets, ["word", "block"])
            .select("seq", "position", "word",
                    (F.col("before") + F.col("in_block")).cast("int").alias("cnt")))


def topic_records(counts: DataFrame) -> DataFrame:
    """The (word,count) text record per word: key = word, value = '(word,cnt)'."""
    return counts.select(F.col("word").alias("key"), count_record("word", "cnt").alias("value"))


def document_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Lines of every document, split on '\\n': doc_id, line_no, line."""
    return docs.select("doc_id", F.posexplode(split_lines(text_col)).alias("line_no", "line"))


def documents_word_count(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Word totals over all lines of all documents."""
    lines = document_lines(docs, text_col)
    return word_count(lines.select(F.explode(split_words("line")).alias("word")))
