"""Cleaning of the database change topic.

Every record ends in exactly one of three places:

* clean: one JSON object of the configured database, with a kept change type and a payload object
  with at least one key; parsed into (seq, source_table, change_type, event_ts, payload map);
* quarantine (``etl_rejects``): text that cannot be read as the expected JSON objects, with the first
  reason that applies: ``bad_json``, ``not_object``, ``duplicate_key``; and, among rows of the
  database with a kept type, a payload that is present but not an object (``not_object``);
* dropped silently, counted per reason: ``other_database``, ``other_type``, ``empty_payload``.

The value is parsed once into a VARIANT; all fields come from it. Payload values become text:
JSON strings unchanged, integers as digits, true/false, nested values as compact JSON, JSON null as
null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.json_check import (
    first_json_char,
    integer_field,
    json_with_repeated_keys,
    single_json_value,
    string_field,
    text_map_field,
    variant_kind,
    with_exact_texts,
    wrapped_variant,
)

# The shop database whose changes feed the dimensions.
DEFAULT_DATABASE = "shopdb"

# Change types that carry row images; markers and other types are dropped.
KEPT_TYPES = ["insert", "update", "delete", "bootstrap-insert"]

CLEAN = "clean"
REJECT = "reject"
DROP = "drop"


def evaluated_once(df: DataFrame, name: str, expr) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated exactly once per row.

    The value comes out of a one-element ``explode``. The optimizer pushes filters through plain
    projections by copying the projected expressions into the predicate; it does not push them
    below a generator, so an expensive parse stays a single evaluation however many later
    predicates and columns read it."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


def classify_changes(records: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Add the parsed envelope, a ``status`` (clean, reject, drop) and a ``reason`` to every
    record (null for clean ones)."""
    df = evaluated_once(records, "_w", wrapped_variant("value"))
    single = single_json_value("_w")
    first = first_json_char("value")
    df = evaluated_once(df, "_e", F.struct(
        single.alias("single"),
        (single & (first == F.lit("{"))).alias("object"),
        F.when(F.col("_w").isNull(), json_with_repeated_keys("value")).alias("repeated"),
        (first == F.lit("{")).alias("brace")))
    df = evaluated_once(df, "_d", F.when(F.col("_e.object"), F.expr("variant_get(_w, '$[0]')")))
    df = evaluated_once(df, "_f", F.struct(
        string_field("_d", "$.database").alias("database"),
        string_field("_d", "$.table").alias("source_table"),
        string_field("_d", "$.type").alias("change_type"),
        integer_field("_d", "$.ts").alias("event_ts"),
        text_map_field("_d", "$.data").alias("payload"),
        F.expr("variant_get(_d, '$.data') IS NULL OR "
               "is_variant_null(variant_get(_d, '$.data'))").alias("data_null")))
    df = (df.withColumn("_single", F.col("_e.single"))
          .withColumn("_object", F.col("_e.object"))
          .withColumn("_repeated", F.coalesce(F.col("_e.repeated"), F.lit(False)))
          .withColumn("_brace", F.coalesce(F.col("_e.brace"), F.lit(False)))
          .withColumnRenamed("_d", "_doc")
          .select("*", "_f.*").drop("_w", "_e", "_f"))
    blank = F.col("value").isNull() | (F.expr("trim(BOTH ' \t\n\r' FROM value)") == F.lit(""))
    type_kept = F.col("change_type").isin(*KEPT_TYPES)
    other_db = F.col("database").isNull() | (F.col("database") != F.lit(database))
    other_type = type_kept.isNull() | ~type_kept
    payload_not_object = ~F.col("data_null") & F.col("payload").isNull()
    empty_payload = F.col("data_null") | (F.size("payload") == 0)
    status = (F.when(blank | ~F.col("_object"), F.lit(REJECT))
              .when(other_db | other_type, F.lit(DROP))
              .when(payload_not_object, F.lit(REJECT))
              .when(empty_payload, F.lit(DROP))
              .otherwise(F.lit(CLEAN)))
    reason = (F.when(blank, F.lit("bad_json"))
              .when(F.col("_single") & ~F.col("_object"), F.lit("not_object"))
              .when(F.col("_repeated") & F.col("_brace"), F.lit("duplicate_key"))
              .when(F.col("_repeated"), F.lit("not_object"))
              .when(~F.col("_object"), F.lit("bad_json"))
              .when(other_db, F.lit("other_database"))
              .when(other_type, F.lit("other_type"))
              .when(payload_not_object, F.lit("not_object"))
              .when(empty_payload, F.lit("empty_payload")))
    return (df.withColumn("status", status).withColumn("reason", reason)
            .withColumn("payload", with_exact_texts("payload", "data"))
            .drop("data_null", "_repeated", "_brace"))


def without_dropped(classified: DataFrame) -> DataFrame:
    """A classified frame with all that :func:`clean_rows` and :func:`reject_rows` read and no more, to be
    kept between the two: the dropped records and the parsed documents are left out."""
    return classified.filter(F.col("status") != DROP).drop("_doc", "_single", "_object", "database")


def clean_rows(classified: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """The clean records of a classified frame: seq, source_table, change_type, event_ts, payload."""
    return (classified.filter(F.col("status") == CLEAN)
            .select("seq", *extra_columns, "source_table", "change_type", "event_ts", "payload"))


def reject_rows(classified: DataFrame) -> DataFrame:
    """The quarantine of a classified frame: seq, value unchanged, reason."""
    return classified.filter(F.col("status") == REJECT).select("seq", "value", "reason")


def etl_clean(records: DataFrame, database: str = DEFAULT_DATABASE,
              extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Clean change records: seq, source_table, change_type, event_ts, payload."""
    return clean_rows(classify_changes(records, database), extra_columns)


def etl_rejects(records: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Quarantine: seq, value unchanged, reason."""
    return reject_rows(classify_changes(records, database))


def etl_drop_counts(records: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Readable records dropped by the database, type and empty-payload tests, counted per reason."""
    return (classify_changes(records, database)
            .filter(F.col("status") == DROP)
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))


def change_envelope_parse(records: DataFrame) -> DataFrame:
    """The envelope of every record that is one JSON object without repeated keys."""
    df = classify_changes(records).filter(F.col("_object"))
    return df.select(
        "seq",
        F.col("database"),
        F.col("source_table").alias("table_name"),
        F.col("change_type"),
        F.col("event_ts"),
        integer_field("_doc", "$.xid").alias("xid"),
        F.coalesce(F.expr("schema_of_variant(variant_get(_doc, '$.old'))").startswith("OBJECT"),
                   F.lit(False)).alias("has_old"),
        F.when(variant_kind("variant_get(_doc, '$.data')").isin("object", "array", "null"),
               variant_kind("variant_get(_doc, '$.data')"))
        .otherwise(F.lit("other")).alias("payload_kind"),
    )


def payload_entries(clean: DataFrame) -> DataFrame:
    """One row per payload entry of the clean records: seq, source_table, column, value."""
    return clean.select("seq", "source_table", F.explode("payload").alias("column", "value"))
