"""Helpers that the training-data jobs share."""

from dimflow.llm import common


def test_long_lists_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(common, "BROADCAST_ROWS", 100)
    rows = spark.range(10).selectExpr("id", "sequence(1, 20) AS spans", "sequence(1, 5) AS few")

    def marked(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString()

    assert marked(common.small_side(rows)) and marked(common.small_side(rows, "few"))
    assert not marked(common.small_side(rows, "spans"))
    assert marked(common.small_side(rows.where("false"), "spans"))
