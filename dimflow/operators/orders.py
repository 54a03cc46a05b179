"""Orders put together from the partial updates of three linked tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order status codes and the column that takes the time an order first had each.
STATUS_TIMES = {"1002": "paid_time", "1003": "cancelled_time", "1004": "finished_time", "1005": "refunding_time"}

ORDER_TABLES = ["order_info", "order_detail", "payment_info"]

ORDER_FIELDS = ["id", "order_id", "user_id", "province_id", "create_time", "operate_time", "total_amount", "order_status", "sku_num"]


def order_changes(clean: DataFrame) -> DataFrame:
    """Changes of orders, their details and payments as columns of text; deletes and rows without an
    id are left out."""
    rows = clean.where(F.col("source_table").isin(ORDER_TABLES) & (F.col("change_type") != "delete"))
    fields = [F.try_element_at("payload", F.lit(c)).alias(c) for c in ORDER_FIELDS]
    return rows.select("source_table", "seq", *fields).where("id IS NOT NULL")


def _newest(column: str, type_: str = "string"):
    """The column's value that arrived last; rows without a value do not count."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("seq"))).try_cast(type_).alias(column)


def order_lifecycle(changes: DataFrame) -> DataFrame:
    """One row per order: its current columns, when it reached each status, and its details and
    payments. ``changes`` is what :func:`order_changes` returns, stored, as it is read three times.

    Columns are merged one by one, so an update that carries few of them keeps the others. Details and
    payments count by their latest row, which makes messages that are delivered again harmless."""
    key = F.col("id").try_cast("bigint")
    times = [F.min(F.when(F.col("order_status") == code, F.col("operate_time"))).alias(name) for code, name in STATUS_TIMES.items()]
    orders = changes.where("source_table = 'order_info'").groupBy(key.alias("order_id")).agg(
        _newest("user_id", "bigint"), _newest("province_id", "bigint"), _newest("create_time"), _newest("total_amount", "decimal(16,2)"),
        _newest("order_status"), *times).where("order_id IS NOT NULL")

    def per_order(table: str, count: str, amount: str, type_: str, name: str) -> DataFrame:
        latest = changes.where(F.col("source_table") == table).groupBy(key.alias("id")).agg(
            F.max_by(F.struct(F.col("order_id").try_cast("bigint").alias("order_id"), F.col(amount).try_cast(type_).alias("amount")), "seq").alias("row"))
        return latest.where("id IS NOT NULL").groupBy("row.order_id").agg(F.count("*").alias(count), F.sum("row.amount").alias(name))

    details = per_order("order_detail", "details", "sku_num", "bigint", "sku_num")
    payments = per_order("payment_info", "payments", "total_amount", "decimal(16,2)", "payment_amount")
    zero = {c: F.coalesce(c, F.lit(0)) for c in ["details", "sku_num", "payments"]}
    return (orders.join(details, "order_id", "left").join(payments, "order_id", "left")
            .withColumns(zero | {"payment_amount": F.coalesce("payment_amount", F.lit(0)).cast("decimal(26,2)")})
            .select("order_id", "user_id", "province_id", "create_time", "total_amount", "order_status", *STATUS_TIMES.values(),
                    "details", "sku_num", "payments", "payment_amount"))
