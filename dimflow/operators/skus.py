"""What becomes of skus: the sales at each price, the way from a look to a purchase, and the skus that
are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.operators.lookup import key_text
from dimflow.operators.ordered import MS_PER_HOUR, last_known


def price_effect(clean: DataFrame, details: DataFrame) -> DataFrame:
    """The periods in which a sku had one price, with what was sold in them.

    Prices come from changes of sku_info, by event time; of changes in the same second the last to
    arrive counts. Details fall into the period that holds their time, and repeated copies count once,
    by the latest. Details before a sku's first price, or of a sku without one, are summed up per sku
    with nulls for period and price."""
    rows = (clean.where("source_table = 'sku_info' AND change_type != 'delete'")
            .select(F.try_element_at("payload", F.lit("id")).alias("sku_id"), (F.col("event_ts") * 1000).alias("at"), "seq",
                    F.try_element_at("payload", F.lit("price")).alias("price"))
            .where("sku_id IS NOT NULL AND at IS NOT NULL AND price IS NOT NULL"))
    prices = rows.groupBy("sku_id", "at").agg(F.max_by("price", "seq").alias("price"))
    starts = last_known(prices, ["sku_id"], ["at"], F.col("price"), "earlier", before=True).where("NOT price <=> earlier")
    # Along negative time, the last known start is the next one.
    turned = starts.select("sku_id", (-F.col("at")).alias("back"), "at", "price")
    periods = last_known(turned, ["sku_id"], ["back"], F.col("at"), "until", before=True).select(
        "sku_id", "at", F.struct(F.expr("at div 1000").alias("from_ts"), F.expr("until div 1000").alias("to_ts"), "price").alias("period"))
    copy = F.max(F.struct("ts_ms", "sku_id", "sku_num", "split_total_amount")).alias("copy")
    sold = details.groupBy("id").agg(copy).where("copy.sku_id IS NOT NULL")
    line = (periods.select("sku_id", "at", F.lit(0).alias("sold"), F.lit(0).cast("long").alias("id"), "period", F.lit(0).alias("sku_num"),
                           F.lit(0).cast("decimal(16,2)").alias("amount"))
            .union(sold.select(key_text("copy.sku_id"), "copy.ts_ms", F.lit(1), "id", F.lit(None).cast(periods.schema["period"].dataType),
                               "copy.sku_num", "copy.split_total_amount")))
    held = last_known(line, ["sku_id"], ["at", "sold", "id"], F.col("period"), "held", MS_PER_HOUR)
    return held.groupBy("sku_id", "held.from_ts", "held.to_ts", "held.price").agg(
        F.sum("sold").alias("details"), F.coalesce(F.sum("sku_num"), F.lit(0)).alias("sku_num"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(26,2)").alias("total_amount"))


def conversion(page_log: DataFrame, clean: DataFrame, details: DataFrame) -> DataFrame:
    """How many people looked at each sku, put it into the cart and bought it, and how many bought
    after looking. Each person's pages, carts and orders of a sku are first brought to one row."""
    none = F.lit(None).cast("bigint")
    views = (page_log.where("page_id = 'good_detail' AND item_type = 'sku_id'")
             .select(F.col("item").alias("sku_id"), key_text("user_id").alias("user"), F.col("ts").alias("viewed"), F.lit(False).alias("carted"), none.alias("bought")))
    carts = (clean.where("source_table = 'cart_info' AND change_type = 'insert'")
             .select(F.try_element_at("payload", F.lit("sku_id")), F.try_element_at("payload", F.lit("user_id")), none, F.lit(True), none))
    orders = details.select(key_text("sku_id"), key_text("user_id"), none, F.lit(False), "ts_ms")
    people = (views.union(carts).union(orders).where("sku_id IS NOT NULL AND user IS NOT NULL").groupBy("sku_id", "user")
              .agg(F.min("viewed").alias("viewed"), F.bool_or("carted").alias("carted"), F.max("bought").alias("bought")))
    return people.groupBy("sku_id").agg(F.count("viewed").alias("viewers"), F.count_if("carted").alias("carters"),
                                        F.count("bought").alias("buyers"), F.count_if(F.expr("bought >= viewed")).alias("converted"))


def bought_together(details: DataFrame) -> DataFrame:
    """Every pair of skus that share an order, with ``lift``: how many times more often they do than
    if skus were spread over orders by chance."""
    held = details.where("sku_id IS NOT NULL").select("order_id", "sku_id").distinct()
    n = held.select("order_id").distinct().count()
    alone = held.groupBy("sku_id").agg(F.count("*").alias("orders"))
    pairs = (held.alias("a").join(held.alias("b"), F.expr("a.order_id = b.order_id AND a.sku_id < b.sku_id"))
             .groupBy(F.col("a.sku_id").alias("sku_a"), F.col("b.sku_id").alias("sku_b")).agg(F.count("*").alias("orders")))
    return (pairs.join(alone.select(F.col("sku_id").alias("sku_a"), F.col("orders").alias("orders_a")), "sku_a")
            .join(alone.select(F.col("sku_id").alias("sku_b"), F.col("orders").alias("orders_b")), "sku_b")
            .select("sku_a", "sku_b", "orders", "orders_a", "orders_b",
                    (F.col("orders").cast("double") * F.lit(n) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
