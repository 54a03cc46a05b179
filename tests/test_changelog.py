"""Cleaning of change records, checked against a plain-Python reading of the same text."""

import json

import oracles
from pyspark.sql import functions as F

from dimflow.operators import changelog
from dimflow.sources import tables


def envelope(table="user_info", type_="insert", data=None, database="shopdb", **extra):
    doc = {"database": database, "table": table, "type": type_, "ts": 1709251200, "xid": 7}
    doc["data"] = {"id": 1, "name": "x"} if data is None else data
    doc.update(extra)
    return json.dumps(doc, ensure_ascii=False)


# Change records made up for the test: every kind of noise the topic carries, plus edge cases.
ODD_VALUES = [
    envelope(),
    envelope(data={"id": 7, "price": "12.50", "flag": True, "gone": None, "name": "  Zoë 张 "}),
    envelope(type_="bootstrap-insert", data={"id": 2}),
    envelope(type_="delete", data={"id": 3}),
    envelope(type_="update", data={"id": 3, "name": "y"}, old={"name": "x"}),
    envelope(data={"id": int("7" * 50), "tree": {"b": {"z": 1, "a": [int("8" * 45), "x"]}, "a": None}, "list": [], "note": "1E5 {"}),
    envelope(type_="INSERT"),
    envelope(type_="bootstrap-start", data={}),
    envelope(type_="table-create"),
    envelope(type_=None),
    envelope(database="otherdb"),
    envelope(database=None),
    envelope(data={}),
    envelope(data=[1, 2]),
    envelope(data="text"),
    envelope(data={"id": None}),
    '{"database":"shopdb","table":"user_info","type":"insert","ts":1,"data":null}',
    '{"database":"shopdb","table":"user_info","type":"insert","ts":1}',
    '{"database":"shopdb","table":"user_info","type":"insert","ts":1,"data":{"id":1,"id":2}}',
    '{"database":"shopdb","database":"shopdb","table":"t","type":"insert","data":{"id":1}}',
    '[{"database":"shopdb","data":{"a":1,"a":2}}]',
    '{"database":"shopdb","table":"user_info","type":"insert","ts":1,"data":{"id":1}} trailing',
    '{"database":"shopdb","table":"user_info","type":"insert","ts":1,"data":{"id":1}}]',
    '{"database":"shopdb","table":"user_info","type":"insert","ts":1,"data":{"id":1}}, {"b":2}',
    '  {"database":"shopdb","table":"user_info","type":"insert","ts":1,"data":{"id":1}}\n',
    '{"database":"shopdb","table":"user_info","type":"insert","ts":1,"data":{"id":1}',
    "{'database':'shopdb','table':'user_info','type':'insert','data':{'id':1}}",
    '{"database":"shopdb","table":"user_info","type":"insert","ts":NaN,"data":{"id":1}}',
    "not json at all",
    "",
    "   ",
    "[1,2]",
    '"text"',
    "null",
    "123",
    "true",
    None,
    "{}",
]


def records(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq bigint, value string")


def test_classification_matches_plain_reading(spark):
    got = {r.seq: r for r in changelog.classify_changes(records(spark, ODD_VALUES)).collect()}
    for seq, value in enumerate(ODD_VALUES):
        status, reason, fields = oracles.classify(value)
        row = got[seq]
        assert (row.status, row.reason) == (status, reason), value
        if status == "clean":
            assert (row.source_table, row.change_type, row.event_ts, dict(row.payload)) == fields, value


def test_every_record_lands_in_exactly_one_place(spark):
    df = records(spark, ODD_VALUES)
    clean = {r.seq for r in changelog.etl_clean(df).collect()}
    rejects = {r.seq for r in changelog.etl_rejects(df).collect()}
    drops = changelog.etl_drop_counts(df).agg(F.sum("rows")).first()[0]
    assert not clean & rejects
    assert len(clean) + len(rejects) + drops == len(ODD_VALUES)


def test_rejects_keep_value_unchanged(spark):
    out = changelog.etl_rejects(records(spark, ODD_VALUES)).collect()
    for r in out:
        assert r.value == ODD_VALUES[r.seq]


def test_payload_text_forms(spark):
    row = changelog.etl_clean(records(spark, [ODD_VALUES[1]])).first()
    assert dict(row.payload) == {"id": "7", "price": "12.50", "flag": "true", "gone": None,
                                 "name": "  Zoë 张 "}


def test_whole_odd_table_matches_plain_reading(spark, data_dir):
    import os
    odd = os.path.join(data_dir, "odd")
    df = tables.change_records(spark, odd if os.path.isdir(odd) else os.path.join(data_dir, "sf0.001"))
    got = {r.seq: r for r in changelog.classify_changes(df).collect()}
    for r in df.select("seq", "value").collect():
        status, reason, fields = oracles.classify(r.value)
        g = got[r.seq]
        assert (g.status, g.reason) == (status, reason), r.value
        if status == "clean":
            assert (g.source_table, g.change_type, g.event_ts, dict(g.payload)) == fields


def test_envelope_fields(spark):
    df = records(spark, [ODD_VALUES[4], '{"a":1}', '{"data":[1],"ts":"5","xid":2}'])
    rows = {r.seq: r for r in changelog.change_envelope_parse(df).collect()}
    assert rows[0].has_old and rows[0].payload_kind == "object" and rows[0].xid == 7
    assert rows[1].database is None and rows[1].payload_kind == "null" and not rows[1].has_old
    assert rows[2].payload_kind == "array" and rows[2].event_ts is None and rows[2].xid == 2


def test_long_strings_and_numbers_are_clean(spark):
    head = '{"database":"shopdb","table":"t","type":"insert","ts":1,"data":{"id":'

    def read(value):
        return tuple(changelog.classify_changes(spark.range(1).select(F.lit(1).alias("seq"), value.alias("value"))).select(
            "reason", F.length(F.col("payload")["note"]), F.col("payload")["id"]).first())

    note = F.repeat(F.lit("x"), 21_000_000)
    assert read(F.concat(F.lit(head + '1,"note":"'), note, F.lit('"}}'))) == (None, 21_000_000, "1")
    assert read(F.concat(F.lit(head + '1,"id":2,"note":"'), note, F.lit('"}}'))) == ("duplicate_key", None, None)
    assert read(F.concat(F.lit(head), F.repeat(F.lit("9"), 1500), F.lit("}}"))) == (None, None, "9" * 1500)
