"""Configuration events, routing, column cut and the fold into images, on small hand-built rows."""

import json
import random

from pyspark.sql import functions as F

from dimflow.functions.names import snake_to_camel, snake_to_camel_name
from dimflow.operators import changelog, config, fold, routing
from dimflow.plans import sync
from dimflow.sources import tables

CFG = "seq bigint, value string"
ROWS = "source_table string, sink_table string, sink_columns string, sink_family string, sink_row_key string"


def cfg_event(seq, op, before=None, after=None):
    return (seq, json.dumps({"before": before, "after": after, "op": op, "ts_ms": 0}))


def cfg(source, sink, cols, key="id", family="info"):
    return {"source_table": source, "sink_table": sink, "sink_columns": cols,
            "sink_family": family, "sink_row_key": key}


def change(seq, table, type_, data):
    return (seq, json.dumps({"database": "shopdb", "table": table, "type": type_, "ts": seq,
                             "data": data}))


def sync_images(spark, rows, events, changes):
    rows_df = spark.createDataFrame(rows, ROWS)
    ev = spark.createDataFrame(events, CFG)
    recs = spark.createDataFrame(changes, "seq bigint, value string")
    clean = changelog.etl_clean(recs, extra_columns=("value",))
    routed = routing.route_changes(clean, config.config_timeline(rows_df, ev), keep=("value",))
    cells = routing.cell_log(routed)
    images = fold.image_cells(cells, config.sink_table_resets(ev))
    return {(r.sink_table, r.row_key, r.column): r.value for r in images.collect()}, routed


def test_column_list_rules(spark):
    df = spark.createDataFrame([("id,name, area_code,iso_code,",), ("a,,b",), ("",), (",,",)], "s string")
    got = [r[0] for r in df.select(config.column_list("s")).collect()]
    assert got == [["id", "name", " area_code", "iso_code"], ["a", "", "b"], [""], []]


def test_snake_to_camel_column_matches_python(spark):
    names = ["source_table", "a_aaaa_aa", "op", "x_", "__a", "A_B", " area_code", "sku_id_", ""]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(snake_to_camel("n")).collect()]
    assert got == [snake_to_camel_name(n) for n in names]
    assert snake_to_camel_name("source_table") == "sourceTable"
    assert snake_to_camel_name("a_aaaa_aa") == "aAaaaAa"


def test_table_actions_and_existing_tables(spark):
    ev = spark.createDataFrame([
        cfg_event(1, "r", after=cfg("a", "dim_a", "id")),
        cfg_event(2, "u", before=cfg("a", "dim_a", "id"), after=cfg("a", "dim_a2", "id")),
        cfg_event(3, "c", after=cfg("b", "dim_b", "id")),
        cfg_event(4, "d", before=cfg("b", "dim_b", "id")),
        cfg_event(5, "c", after=cfg("c", "dim_a", "id", family="other")),
    ], CFG)
    actions = [(r.seq, r.step, r.sink_table, r.action) for r in
               config.sink_ddl_actions(ev).orderBy("seq", "step").collect()]
    assert actions == [(1, 1, "dim_a", "create"), (2, 1, "dim_a2", "drop"), (2, 2, "dim_a2", "create"),
                       (3, 1, "dim_b", "create"), (4, 1, "dim_b", "drop"), (5, 1, "dim_a", "create")]
    existing = {r.sink_table: (r.sink_family, r.created_seq) for r in config.dim_tables_existing(ev).collect()}
    assert existing == {"dim_a": ("info", 1), "dim_a2": ("info", 2)}


def test_fold_rules(spark):
    rows = [("user_info", "dim_user", "id,name,level", "info", "id"),
            ("base_dic", "dim_dic", "dic_name", "info", "dic_code")]
    events = [cfg_event(100, "u", before=cfg("user_info", "dim_user", "id,name,level"),
                        after=cfg("user_info", "dim_user", "id,name,level"))]
    changes = [
        change(10, "user_info", "insert", {"id": 1, "name": "a", "level": "1", "secret": "s"}),
        change(20, "user_info", "insert", {"id": 2, "name": "b", "level": "1"}),
        change(110, "user_info", "bootstrap-insert", {"id": 1, "name": "a", "level": "1"}),
        change(120, "user_info", "update", {"id": 1, "name": None, "level": "2"}),
        change(130, "user_info", "insert", {"id": 3, "name": "c", "op_type": "x"}),
        change(140, "user_info", "delete", {"id": 3}),
        change(150, "user_info", "delete", {"id": 9}),
        change(160, "user_info", "insert", {"id": 3, "level": "5"}),
        change(170, "user_info", "insert", {"name": "no key"}),
        change(180, "base_dic", "insert", {"dic_code": "A1", "dic_name": "n", "parent_code": "p"}),
        change(190, "unconfigured", "insert", {"id": 1}),
    ]
    images, routed = sync_images(spark, rows, events, changes)
    assert images == {
        ("dim_user", "1", "id"): "1", ("dim_user", "1", "name"): "a", ("dim_user", "1", "level"): "2",
        ("dim_user", "3", "id"): "3", ("dim_user", "3", "level"): "5",
        ("dim_dic", "A1", "dic_name"): "n",
    }
    rejects = routing.routing_rejects(routed).collect()
    assert [(r.seq, r.reason) for r in rejects] == [(170, "null_row_key")]


def test_route_uses_configuration_in_force_at_arrival(spark):
    rows = [("sku_info", "dim_sku", "id,price,desc", "info", "id")]
    events = [cfg_event(50, "u", before=cfg("sku_info", "dim_sku", "id,price,desc"),
                        after=cfg("sku_info", "dim_sku", "id,price")),
              cfg_event(70, "d", before=cfg("sku_info", "dim_sku", "id,price")),
              cfg_event(90, "c", after=cfg("sku_info", "dim_sku_new", "id"))]
    changes = [change(s, "sku_info", "update", {"id": 7, "price": str(s), "desc": "d"})
               for s in (40, 50, 60, 70, 80, 95)]
    images, routed = sync_images(spark, rows, events, changes)
    # An event governs records with a higher seq only; 80 arrives after the delete.
    assert sorted(r.seq for r in routed.collect()) == [40, 50, 60, 70, 95]
    # dim_sku was reset at 50 and dropped at 70, so only the new sink keeps a row.
    assert images == {("dim_sku_new", "7", "id"): "7"}


def _random_log(n=400, seed=3):
    rnd = random.Random(seed)
    out = []
    for seq in range(n):
        key = str(rnd.choice([1, 2, 3, 7, 7, 7]))
        if rnd.random() < 0.1:
            out.append((seq, "t", key, None, None))
        else:
            col = rnd.choice(["a", "b", "c"])
            out.append((seq, rnd.choice(["t", "u"]), key, col, rnd.choice(["x", "y", None, str(seq)])))
    return out


def _fold_by_hand(log, resets):
    image = {}
    for seq, table, key, col, value in sorted(log):
        if seq <= resets.get(table, -1):
            continue
        if col is None:
            for k in [k for k in image if k[:2] == (table, key)]:
                del image[k]
        elif value is not None:
            image[(table, key, col)] = value
    return image


def test_fold_equals_replay_in_any_input_order(spark):
    log = [r for r in _random_log() if not (r[3] is not None and r[4] is None)]
    resets = {"u": 200}
    expect = _fold_by_hand(log, resets)
    reset_df = spark.createDataFrame([("u", 200)], "sink_table string, reset_seq bigint")
    for seed in (0, 1):
        shuffled = log[:]
        random.Random(seed).shuffle(shuffled)
        cells = spark.createDataFrame(shuffled, "seq bigint, sink_table string, row_key string, "
                                                "column string, value string").repartition(5)
        got = {(r.sink_table, r.row_key, r.column): r.value
               for r in fold.image_cells(cells, reset_df).collect()}
        assert got == expect


def test_no_task_parses_more_than_its_share_of_records(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "RECORDS_PER_TASK", 50)
    spark.range(4000).selectExpr("id AS seq", "0 AS msg_partition", "id AS msg_offset", "'{}' AS value").coalesce(1).write.parquet(f"{scratch}/change_records.parquet")
    records = tables.change_records(spark, scratch)
    assert records.rdd.getNumPartitions() == 80 and records.distinct().count() == 4000


def test_what_is_kept_of_parsed_records(spark):
    """Made-up records: one clean, one rejected, one of another database."""
    values = ['{"database":"shopdb","table":"t","type":"insert","ts":1,"data":{"id":1}}', "{", '{"database":"other","table":"t","type":"insert","data":{"id":1}}']
    classified = changelog.classify_changes(spark.createDataFrame(list(enumerate(values)), "seq long, value string"))
    kept = changelog.without_dropped(classified)
    assert {r.seq for r in kept.collect()} == {0, 1}
    assert set(kept.columns) == {"seq", "value", "source_table", "change_type", "event_ts", "payload", "status", "reason"}
    assert changelog.clean_rows(kept).collect() == changelog.clean_rows(classified).collect()
    assert changelog.reject_rows(kept).collect() == changelog.reject_rows(classified).collect()


def test_salted_routing_equals_broadcast_routing(spark):
    rows = [("sku_info", "dim_sku", "id,price", "info", "id"), ("user_info", "dim_user", "id,name", "info", "id")]
    events = [cfg_event(30, "u", before=cfg("sku_info", "dim_sku", "id,price"),
                        after=cfg("sku_info", "dim_sku", "id")),
              cfg_event(60, "d", before=cfg("user_info", "dim_user", "id,name")),
              cfg_event(80, "c", after=cfg("user_info", "dim_user", "id"))]
    # Mostly one hot table, a table without configuration and records on event boundaries.
    changes = ([change(s, "sku_info", "update", {"id": s % 5, "price": str(s)}) for s in range(0, 120, 2)]
               + [change(s, "user_info", "insert", {"id": s, "name": "n"}) for s in (1, 31, 61, 63, 81, 83)]
               + [change(s, "cart_info", "insert", {"id": s}) for s in (3, 5)])
    rows_df = spark.createDataFrame(rows, ROWS)
    timeline = config.config_timeline(rows_df, spark.createDataFrame(events, CFG))
    clean = changelog.etl_clean(spark.createDataFrame(changes, "seq bigint, value string"),
                                extra_columns=("value",))
    broadcast = routing.route_changes(clean, timeline, keep=("value",))
    salted = routing.route_changes(clean, timeline, keep=("value",), max_broadcast_rows=0, salt_buckets=7)
    assert "BroadcastHashJoin" not in salted._jdf.queryExecution().executedPlan().toString()
    got = sorted(tuple(r) for r in salted.collect())
    assert got == sorted(tuple(r) for r in broadcast.collect())
    # user_info is deleted from 60 to its re-creation at 80; cart_info has no configuration.
    assert {r[0] for r in got} == set(range(0, 120, 2)) | {1, 31, 81, 83}


def test_median_seq_is_exact_beyond_double_precision(spark, tmp_path):
    start = 170_900_000_000_300_001
    for name, seqs, median in [("odd", [start, start + 1, start + 90_000_000], start + 1),
                               ("even", [start + 2, start, start + 1, start + 7], start + 1), ("none", [], None)]:
        spark.createDataFrame([(s,) for s in seqs], "seq bigint").write.parquet(f"{tmp_path}/{name}/change_records.parquet")
        assert sync.median_seq(spark, f"{tmp_path}/{name}") == median
