"""Queries about single shoppers and the clean action table behind them
(``user_behavior``): visits, purchase propensity and curated actions.

Every query takes ``(spark, base_dir)``, where ``base_dir`` holds one table
per feed, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.text import code
from shopstream.functions.time import floor_div
from shopstream.operators.affinity import recommend, related_items
from shopstream.operators.sessions import idle_sessions
from shopstream.session import cut_lineage
from shopstream.sources.tables import read_table

ACTIONS = ("pv", "cart", "fav", "buy")
IDLE_SECONDS = 1800
DAY_SECONDS = 86_400
# Weight of the overall buying rate in the rate of a group of like shoppers.
PRIOR_SHOPPERS = 20


def shopper_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All actions, with the trimmed action code."""
    return read_table(spark, base_dir, "user_behavior").withColumn("behavior", code("behavior"))


def shopper_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits of every shopper; one ends when over half an hour passes without
    an action."""
    return idle_sessions(shopper_actions(spark, base_dir), IDLE_SECONDS)


# ------------------------------------------------------------- curated actions


def unknown_actions(behavior: DataFrame) -> DataFrame:
    """Rows whose trimmed action is none of the known ones, unchanged."""
    return behavior.filter(~F.coalesce(code("behavior").isin(*ACTIONS), F.lit(False)))


def known_actions(behavior: DataFrame) -> DataFrame:
    """All other rows, with the trimmed action."""
    return behavior.withColumn("behavior", code("behavior")).filter(F.col("behavior").isin(*ACTIONS))


def common_categories(rows: DataFrame) -> DataFrame:
    """The ``common_category`` of each item: that of most rows, the smallest of equally
    common ones."""
    return (
        rows.filter(F.col("category_id").isNotNull())
        .groupBy("item_id", "category_id")
        .agg(F.count("*").alias("rows"))
        .groupBy("item_id")
        .agg(F.max_by("category_id", F.struct("rows", -F.col("category_id"))).alias("common_category"))
    )


def curate(behavior: DataFrame) -> DataFrame:
    """One row per known action: redelivered copies (equal shopper, item, action
    and second) are merged into the one that arrived first.

    A category that no copy carries is filled with the item's most common one,
    the smallest of equally common ones. Both steps count before they shuffle, so
    a promoted item costs one row per task and category.
    """
    known = known_actions(behavior)
    arrival = F.struct("arrival_ts", "seq", "category_id")
    actions = known.groupBy("user_id", "item_id", "behavior", "ts").agg(
        F.min(arrival)["seq"].alias("seq"),
        F.min(F.when(F.col("category_id").isNotNull(), arrival))["category_id"].alias("own_category"),
        F.count("*").alias("copies"),
    )
    return actions.join(common_categories(known), "item_id", "left").select(
        "seq",
        "user_id",
        "item_id",
        F.coalesce("own_category", "common_category").alias("category_id"),
        "behavior",
        F.timestamp_seconds("ts").alias("event_ts"),
        "copies",
    )


def curated_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shopper-action feed without copies, gaps in categories and unknown
    actions."""
    return curate(read_table(spark, base_dir, "user_behavior"))


# ------------------------------------------------------------- recommended items


def wanted_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each shopper put in the cart, marked as a favourite or bought."""
    return shopper_actions(spark, base_dir).filter(F.col("behavior").isin("cart", "fav", "buy")).select("user_id", "item_id").distinct()


def recommended_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten items for every shopper, wanted by others who share their taste."""
    wants = cut_lineage(wanted_items(spark, base_dir))
    return recommend(wants, related_items(wants))


def write_recommendations(spark: SparkSession, base_dir: str, related_path: str, recommended_path: str) -> None:
    """Replaces the table of each item's related items and that of the recommendations."""
    wants = cut_lineage(wanted_items(spark, base_dir))
    related_items(wants).write.mode("overwrite").parquet(related_path)
    recommend(wants, spark.read.parquet(related_path)).write.mode("overwrite").parquet(recommended_path)


# ---------------------------------------------------------- purchase propensity


def _level(per_day: Column) -> Column:
    """Doubling steps of a daily rate."""
    return F.floor(F.log2(1 + 8 * per_day)).cast("int")


def _habits(daily: DataFrame, first_day: int, until: int) -> DataFrame:
    """How active each shopper was, and how keen to buy, before the day ``until``."""
    days = until - first_day
    return (
        daily.filter(F.col("day") < until)
        .groupBy("user_id")
        .agg(_level(F.sum("actions") / days).alias("active"), _level(F.sum("buys") / days).alias("keen"))
    )


def _with_purchase(habits: DataFrame, daily: DataFrame, day: int) -> DataFrame:
    """``habits`` with ``bought``: whether the shopper bought on that day."""
    buyers = daily.filter((F.col("day") == day) & (F.col("buys") > 0)).select("user_id", F.lit(True).alias("bought"))
    return habits.join(buyers, "user_id", "left").withColumn("bought", F.coalesce("bought", F.lit(False)))


def purchase_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance that each shopper buys on the latest day, and whether they did.

    Shoppers with like habits share a chance: the part of them that bought on
    the day before, judged by their habits until then. Small groups lean on the
    rate of all. The latest day itself teaches nothing. The table of groups has
    one row for each pair of activity levels, a few hundred at most.
    """
    actions = shopper_actions(spark, base_dir).withColumn("day", floor_div(F.col("ts"), DAY_SECONDS))
    daily = actions.groupBy("user_id", "day").agg(
        F.count("*").alias("actions"), F.count(F.when(F.col("behavior") == "buy", 1)).alias("buys")
    )
    first_day, last_day = actions.agg(F.min("day"), F.max("day")).first()
    if first_day is None:
        first_day = last_day = 0
    taught = _with_purchase(_habits(daily, first_day, last_day - 1), daily, last_day - 1)
    bought = F.count(F.when(F.col("bought"), 1))
    overall = taught.agg((bought / F.greatest(F.count("*"), F.lit(1))).alias("overall"))
    groups = taught.groupBy("active", "keen").agg(F.count("*").alias("shoppers"), bought.alias("buyers"))
    scored = _with_purchase(_habits(daily, first_day, last_day), daily, last_day)
    scored = scored.join(F.broadcast(groups), ["active", "keen"], "left").join(F.broadcast(overall))
    seen = F.coalesce("shoppers", F.lit(0))
    chance = (F.coalesce("buyers", F.lit(0)) + PRIOR_SHOPPERS * F.col("overall")) / (seen + PRIOR_SHOPPERS)
    return scored.select("user_id", chance.alias("probability"), "bought")


# -------------------------------------------------------------- category demand


def category_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected buys of each category on the latest day, for stock planning, beside
    those of that day and of the day before.

    A category's daily buys until then are drawn towards the mean of all categories,
    the more so the more of the differences between them is mere chance: buys that
    differ by chance alone have a variance equal to their mean. The latest day
    itself teaches nothing.
    """
    actions = read_table(spark, base_dir, "user_behavior").select("category_id", floor_div(F.col("ts"), DAY_SECONDS).alias("day"), (code("behavior") == "buy").alias("buy"))
    first_day, last_day = actions.agg(F.min("day"), F.max("day")).first()
    if first_day is None:
        first_day = last_day = 0
    buys = lambda days: F.count(F.when(F.col("buy") & days, 1))
    day = F.col("day")
    categories = (
        actions.filter("category_id is not null")
        .groupBy("category_id")
        .agg(F.min("day").alias("since"), buys(day < last_day).alias("past"), buys(day == last_day - 1).alias("previous"), buys(day == last_day).alias("bought"))
        .filter(F.col("since") < last_day)
    )
    overall = categories.agg(F.avg("past").alias("mean"), F.var_pop("past").alias("variance"))
    own = F.when(F.col("variance") > F.col("mean"), 1 - F.col("mean") / F.col("variance")).otherwise(0.0)
    forecast = (F.col("mean") + own * (F.col("past") - F.col("mean"))) / max(1, last_day - first_day)
    return categories.join(F.broadcast(overall)).select("category_id", forecast.alias("forecast"), "previous", "bought")


# ---------------------------------------------------------------- reference SQL

SHOPPER_SESSIONS_SQL = """
WITH e AS (SELECT *, trim(behavior) AS b, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) > 1800 AS gap
           FROM user_behavior),
s AS (SELECT *, sum(CASE WHEN gap THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS n FROM e),
i AS (SELECT user_id, n, item_id, bool_or(b = 'cart') AND NOT bool_or(b = 'buy') AS abandoned
      FROM s GROUP BY user_id, n, item_id),
a AS (SELECT user_id, n, count(*) FILTER (WHERE abandoned) AS abandoned_items FROM i GROUP BY user_id, n)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp(max(ts) * 1000000) AS session_end,
       count(*) AS actions, count(*) FILTER (WHERE b = 'pv') AS page_views, count(*) FILTER (WHERE b = 'buy') AS buys,
       first(item_id ORDER BY ts, seq) AS first_item_id, any_value(abandoned_items) AS abandoned_items
FROM s JOIN a USING (user_id, n) GROUP BY user_id, n
"""

CURATED_BEHAVIOR_SQL = """
WITH k AS (SELECT * REPLACE (trim(behavior) AS behavior) FROM user_behavior
           WHERE trim(behavior) IN ('pv', 'cart', 'fav', 'buy')),
c AS (SELECT item_id, category_id,
             row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, category_id) AS place
      FROM k WHERE category_id IS NOT NULL GROUP BY item_id, category_id),
a AS (SELECT first(seq ORDER BY arrival_ts, seq) AS seq, user_id, item_id, behavior, ts, count(*) AS copies,
             first(category_id ORDER BY arrival_ts, seq) FILTER (WHERE category_id IS NOT NULL) AS own
      FROM k GROUP BY user_id, item_id, behavior, ts)
SELECT seq, user_id, a.item_id, coalesce(own, c.category_id) AS category_id, behavior,
       make_timestamp(ts * 1000000) AS event_ts, copies
FROM a LEFT JOIN c ON c.item_id = a.item_id AND c.place = 1
"""

RECOMMENDED_ITEMS_SQL = """
WITH w AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE trim(behavior) IN ('cart', 'fav', 'buy')),
n AS (SELECT item_id, count(*) AS n FROM w GROUP BY item_id),
p AS (SELECT a.item_id, b.item_id AS other, count(*) AS shared FROM w a JOIN w b USING (user_id)
      WHERE a.item_id <> b.item_id GROUP BY a.item_id, b.item_id),
s AS (SELECT p.item_id, other, shared / (x.n + y.n - shared) AS similarity
      FROM p JOIN n x ON x.item_id = p.item_id JOIN n y ON y.item_id = other),
r AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other) <= 10),
c AS (SELECT user_id, other AS item_id, count(*) AS matches, max(similarity) AS similarity
      FROM w JOIN r USING (item_id) GROUP BY user_id, other)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY matches DESC, similarity DESC, item_id) AS rank,
       item_id, matches, similarity
FROM c ANTI JOIN w USING (user_id, item_id) QUALIFY rank <= 10
"""

CATEGORY_DEMAND_SQL = """
WITH a AS (SELECT category_id, ts // 86400 AS day, trim(behavior) = 'buy' AS buy FROM user_behavior),
d AS (SELECT min(day) AS first_day, max(day) AS last_day FROM a),
c AS (SELECT category_id, count(*) FILTER (WHERE buy AND day < last_day) AS past,
             count(*) FILTER (WHERE buy AND day = last_day - 1) AS previous, count(*) FILTER (WHERE buy AND day = last_day) AS bought
      FROM a, d WHERE category_id IS NOT NULL GROUP BY category_id HAVING min(day) < any_value(last_day)),
m AS (SELECT avg(past) AS mean, var_pop(past) AS variance FROM c)
SELECT category_id, (mean + CASE WHEN variance > mean THEN 1 - mean / variance ELSE 0 END * (past - mean)) / (last_day - first_day) AS forecast,
       previous, bought
FROM c, m, d
"""
