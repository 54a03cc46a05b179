"""Traffic of the shop's app: searches over time, visits, and the orders that searches lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.timefmt import MS_PER_DAY, SHOP_ZONE, local_timestamp_ntz
from dimflow.operators.lookup import key_text
from dimflow.operators.ordered import last_known


def keyword_page_views(page_log: DataFrame, window: str = "10 minutes", zone: str = SHOP_ZONE) -> DataFrame:
    """Result pages opened from the search page, counted per keyword and tumbling window of local
    time: window_start, window_end, keyword, page_views.

    Going back to a result list repeats its keyword but is no new search, so only pages that the
    search page led to count. Keywords are compared in lower case without blanks around them; empty
    ones and pages without a time are left out."""
    searched = (page_log.where((F.col("item_type") == "keyword") & (F.col("last_page_id") == "search"))
                .select(F.lower(F.trim("item")).alias("keyword"), local_timestamp_ntz("ts", zone).alias("local"))
                .where("keyword != ''"))
    return (searched.groupBy(F.window("local", window).alias("w"), "keyword").agg(F.count("*").alias("page_views"))
            .select(F.date_format("w.start", "yyyy-MM-dd HH:mm:ss").alias("window_start"),
                    F.date_format("w.end", "yyyy-MM-dd HH:mm:ss").alias("window_end"), "keyword", "page_views"))


def page_visits(page_log: DataFrame) -> DataFrame:
    """The log cut into visits: one row per visit of a device, with its length, first and last page,
    searches, and whether it got as far as paying.

    A visit starts at a page that no other page led to, or at the device's first one, and goes on to
    the next start in order of time. Late rows belong where their time puts them. A busy device's log
    is cut in many tasks; its visits are then added up per visit, not per device."""
    rows = last_known(page_log.select("mid", "ts", "seq", "user_id", "page_id", "last_page_id", "item_type", "during_time"),
                      ["mid"], ["ts", "seq"], F.when(F.col("last_page_id").isNull(), F.col("seq")), "visit")
    place = F.struct("ts", "seq", "page_id")
    visits = rows.groupBy("mid", "visit").agg(
        F.min(place).alias("first"), F.max(place).alias("last"),
        F.max_by("user_id", F.when(F.col("user_id").isNotNull(), F.struct("ts", "seq"))).alias("user_id"),
        F.count("*").alias("pages"), F.sum(F.coalesce("during_time", F.lit(0))).alias("stay_ms"),
        F.count_if((F.col("last_page_id") == "search") & (F.col("item_type") == "keyword")).alias("searches"),
        F.bool_or(F.col("page_id") == "payment").alias("reached_payment"))
    return visits.select("mid", F.col("first.seq").alias("start_seq"), "user_id", F.col("first.ts").alias("start_ts"),
                         F.col("last.ts").alias("end_ts"), F.col("first.page_id").alias("entry_page"),
                         F.col("last.page_id").alias("exit_page"), "pages", "stay_ms", "searches", "reached_payment")


def search_orders(page_log: DataFrame, details: DataFrame, within_ms: int = MS_PER_DAY) -> DataFrame:
    """What each search keyword sells: every order detail is credited to its buyer's latest search
    before it, if that is at most ``within_ms`` old.

    One row per keyword: its searches, and the details, orders and amount credited to it. Details
    without such a search are summed up under a null keyword. Repeated copies of a detail count once,
    by the latest. Searches and details of a user are put in one time line, so neither side is sent
    to all tasks, and busy users are spread over many."""
    searches = (page_log.where("item_type = 'keyword' AND item IS NOT NULL AND user_id IS NOT NULL")
                .select("user_id", "ts", F.lit(0).alias("bought"), "seq", F.struct("ts", F.col("item").alias("keyword")).alias("search"),
                        F.lit(None).cast("bigint").alias("order_id"), F.lit(None).cast("decimal(16,2)").alias("amount")))
    copy = F.max(F.struct("ts_ms", "user_id", "order_id", "split_total_amount")).alias("copy")
    bought = (details.groupBy("id").agg(copy)
              .select("copy.user_id", F.col("copy.ts_ms").alias("ts"), F.lit(1).alias("bought"), F.col("id").alias("seq"),
                      F.lit(None).cast(searches.schema["search"].dataType).alias("search"), "copy.order_id",
                      F.col("copy.split_total_amount").alias("amount")))
    line = last_known(searches.union(bought), ["user_id"], ["ts", "bought", "seq"], F.col("search"), "latest")
    recent = F.when(F.col("ts") - F.col("latest.ts") <= within_ms, F.col("latest.keyword"))
    return line.groupBy(recent.alias("keyword")).agg(
        F.count_if(F.col("bought") == 0).alias("views"), F.count_if(F.col("bought") == 1).alias("details"),
        F.count_distinct("order_id").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(26,2)").alias("amount"))


def user_retention(clean: DataFrame, page_log: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Of the users who registered on a day, how many opened the app on each later day.

    One row per registration day and number of days since, the day itself always among them. Users
    register when their row is first inserted."""
    def day(ts_ms):
        return local_timestamp_ntz(ts_ms, zone).cast("date")

    inserts = clean.where("source_table = 'user_info' AND change_type = 'insert' AND event_ts IS NOT NULL")
    users = (inserts.select(F.try_element_at("payload", F.lit("id")).alias("user"), "event_ts").where("user IS NOT NULL")
             .groupBy("user").agg(day(F.min("event_ts") * 1000).alias("registered")))
    active = page_log.where("user_id IS NOT NULL").select(key_text("user_id").alias("user"), day("ts").alias("day")).distinct()
    later = users.join(active, "user").select("registered", F.date_diff("day", "registered").alias("days_later")).where("days_later >= 0")
    # Every user is counted on day 0, active or not.
    counted = (users.select("registered", F.lit(0).alias("days_later"), F.lit(1).alias("new"), F.lit(0).alias("active"))
               .union(later.select("registered", "days_later", F.lit(0), F.lit(1)))
               .groupBy("registered", "days_later").agg(F.sum("new").alias("new"), F.sum("active").alias("active_users")))
    of_day = Window.partitionBy("registered")
    return counted.select(F.date_format("registered", "yyyy-MM-dd").alias("register_day"), "days_later",
                          F.sum("new").over(of_day).alias("new_users"), "active_users")
