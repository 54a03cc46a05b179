"""Word-count queries over the text line stream and over a document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.operators import words as ops
from dimflow.session import new_work_dir
from dimflow.sinks.store import write_topic
from dimflow.sources import tables


def words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.words(tables.text_lines(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_count(words(spark, tables_dir))


def word_count_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_count_running(words(spark, tables_dir))


def word_count_topic_records(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Write the final count of every word to a topic, and return the records from there."""
    topic = topic_dir or new_work_dir(spark, "word-count-topic")
    records = ops.topic_records(word_count(spark, tables_dir))
    write_topic(records, topic)
    return spark.read.schema(records.schema).parquet(topic)


def documents_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.documents_word_count(tables.documents(spark, tables_dir))


# The queries above stated in SQL over the same tables (DuckDB dialect). DuckDB's string_split
# keeps trailing empty pieces, so they are cut off by taking the text up to its last non-blank.

_WORD_LISTS_SQL = """
SELECT seq,
       CASE WHEN line = '' THEN ['']
            WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(line, ' '), ' ') END AS ws
FROM text_lines
"""

WORDS_SQL = f"""
SELECT seq, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS position, unnest(ws) AS word
FROM ({_WORD_LISTS_SQL})
"""

WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS INTEGER) AS cnt FROM ({WORDS_SQL}) GROUP BY word
"""

WORD_COUNT_RUNNING_SQL = f"""
SELECT seq, position, word,
       CAST(count(*) OVER (PARTITION BY word ORDER BY seq, position
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS cnt
FROM ({WORDS_SQL})
"""

WORD_COUNT_TOPIC_RECORDS_SQL = f"""
SELECT word AS key, '(' || word || ',' || CAST(cnt AS VARCHAR) || ')' AS value FROM ({WORD_COUNT_SQL})
"""

DOCUMENTS_WORD_COUNT_SQL = """
WITH lines AS (
  SELECT unnest(CASE WHEN text = '' THEN [''] ELSE string_split(text, chr(10)) END) AS line
  FROM documents WHERE text IS NOT NULL
), ws AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS ws
  FROM lines
)
SELECT word, CAST(count(*) AS INTEGER) AS cnt FROM (SELECT unnest(ws) AS word FROM ws) GROUP BY word
"""

WORD_COUNT_STREAM_SQL = f"""
SELECT word, cnt, '(' || word || ',' || CAST(cnt AS VARCHAR) || ')' AS value FROM ({WORD_COUNT_SQL})
"""
