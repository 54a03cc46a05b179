"""Lookups keep every fact once and compare keys as decimal text."""

from dimflow.operators.lookup import broadcast_if_small, lookup_dim, lookup_hits


def test_lookup_keeps_every_fact(spark):
    facts = spark.createDataFrame([(1, 7), (1, 7), (2, None), (3, 8), (4, 70)], "id bigint, sku_id bigint")
    image = spark.createDataFrame([("7", "seven"), (" 8", "padded"), ("70", "seventy")],
                                  "row_key string, name string")
    for broadcast in (False, True):
        out = sorted(tuple(r) for r in lookup_dim(facts, image, "sku_id", {"sku_name": "name"},
                                                  broadcast).collect())
        assert out == [(1, 7, "seven"), (1, 7, "seven"), (2, None, None), (3, 8, None), (4, 70, "seventy")]
    hits = lookup_hits(facts, image, "sku_id", "dim_sku_info").first()
    assert (hits.facts, hits.null_keys, hits.hits, hits.misses) == (5, 1, 3, 1)


def test_broadcast_only_when_small(spark):
    df = spark.range(50)
    assert "broadcast" in broadcast_if_small(df, 100)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in broadcast_if_small(df, 10)._jdf.queryExecution().analyzed().toString().lower()


def plan(df):
    return df._jdf.queryExecution().analyzed().toString().lower()


def test_broadcast_bounded_by_bytes(spark):
    df = spark.createDataFrame([(i, "x" * 100) for i in range(20)], "id bigint, text string")
    assert "broadcast" in plan(broadcast_if_small(df, max_rows=100, max_bytes=1 << 20))
    assert "broadcast" not in plan(broadcast_if_small(df, max_rows=100, max_bytes=1000))
    empty = df.limit(0)
    assert "broadcast" in plan(broadcast_if_small(empty, max_rows=100, max_bytes=0))
