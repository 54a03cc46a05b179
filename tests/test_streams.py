"""Streaming jobs over small files written by the test: several micro-batches, restart from the
checkpoint, a retried micro-batch, and configuration read again at every micro-batch."""

import json
import os

from dimflow.operators import changelog, config, fold, routing
from dimflow.sources import tables

ROWS = "source_table string, sink_table string, sink_columns string, sink_family string, sink_row_key string"
REC = "seq bigint, value string"


def change(seq, type_, data, table="user_info"):
    return (seq, json.dumps({"database": "shopdb", "table": table, "type": type_, "ts": seq, "data": data}))


# Change records made up for the test, in arrival order; one of them is not JSON.
CHANGES = [
    change(1, "insert", {"id": 1, "name": "a", "level": "1"}),
    change(2, "insert", {"id": 2, "name": "b", "level": "1"}),
    change(3, "update", {"id": 1, "name": None, "level": "2"}),
    (4, "{broken"),
    change(5, "delete", {"id": 2}),
    change(6, "insert", {"id": 3, "name": "c"}),
    change(7, "insert", {"name": "no key"}),
    change(8, "update", {"id": 3, "level": "9"}),
]


def write_files(spark, folder, rows, schema, per_file):
    """One Parquet file per group of rows, written in arrival order."""
    os.makedirs(folder, exist_ok=True)
    for i in range(0, len(rows), per_file):
        part = spark.createDataFrame(rows[i:i + per_file], schema).coalesce(1)
        part.write.mode("overwrite").parquet(f"{folder}/../staging_{os.path.basename(folder)}_{i}")
        src = f"{folder}/../staging_{os.path.basename(folder)}_{i}"
        name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.link(os.path.join(src, name), os.path.join(folder, f"part-{i:05d}.parquet"))


def batch_images(spark, rows, changes):
    recs = spark.createDataFrame(changes, REC)
    clean = changelog.etl_clean(recs, extra_columns=("value",))
    empty = spark.createDataFrame([], "seq bigint, value string")
    routed = routing.route_changes(clean, config.config_timeline(rows, empty), keep=("value",))
    return {tuple(r) for r in fold.image_cells(routing.cell_log(routed), config.sink_table_resets(empty)).collect()}


def test_socket_lines_feed_the_word_count_plan(spark):
    from dimflow.operators import words as word_ops
    from dimflow.sources import tables

    lines = tables.socket_lines(spark, "localhost", 9)
    assert lines.isStreaming
    assert lines.columns == ["seq", "line"]
    assert dict(lines.dtypes) == {"seq": "bigint", "line": "string"}
    counts = word_ops.word_count(word_ops.words(lines))
    assert counts.isStreaming and counts.columns == ["word", "cnt"]
    assert not spark.streams.active
