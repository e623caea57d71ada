"""Queries over login attempts (``logins``, ``gateway_logins``): failed-login alerts and the
account-takeover pattern.

Only the trimmed, case-sensitive code 'fail' is a failure and 'success' a
success. Event-order patterns take a user's events in (ts, seq) order; the
arrival-order alert takes them in (arrival_ts, seq) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.text import code
from shopstream.operators.bursts import failure_bursts
from shopstream.operators.groups import linked_groups
from shopstream.operators.patterns import consecutive_pairs, with_neighbours
from shopstream.sources.tables import read_table, with_event_time_seconds

FAIL = "fail"
SUCCESS = "success"
FAIL_WITHIN_US = 2_000_000
TAKEOVER_WITHIN_US = 10_000_000


def login_events(spark: SparkSession, base_dir: str) -> DataFrame:
    events = with_event_time_seconds(read_table(spark, base_dir, "logins"))
    return events.withColumn("_code", code("event_type")).withColumn("_t", F.unix_micros("event_ts"))


def _is_fail() -> F.Column:
    return F.col("_code") == F.lit(FAIL)


def login_fail_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts of two or more failures within two seconds of the burst's
    first failure, not interrupted by another event."""
    return failure_bursts(login_events(spark, base_dir), "user_id", "event_ts", "seq", _is_fail(), "2s", 2)


def login_fail_bursts_by_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same bursts per source address, over all accounts that it tries, from
    the sign-in gateway's feed; attempts without an address are left out."""
    events = with_event_time_seconds(read_table(spark, base_dir, "gateway_logins"))
    events = events.withColumn("_code", code("event_type")).withColumn("ip", code("ip")).filter(F.col("ip").isNotNull())
    return failure_bursts(events, "ip", "event_ts", "seq", _is_fail(), "2s", 2, distinct=("user_id", "users"))


def login_fail_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """In arrival order: a failure directly after a failure of the same
    user less than two seconds apart (either way) alerts at once."""
    pairs = consecutive_pairs(
        login_events(spark, base_dir),
        "user_id",
        ["arrival_ts", "seq"],
        "arrival_ts",
        _is_fail(),
        _is_fail(),
        FAIL_WITHIN_US,
        absolute=True,
    )
    return pairs.select(
        F.col("seq").alias("alert_seq"),
        "user_id",
        F.timestamp_micros(F.col("prev1._t")).alias("first_fail_ts"),
        F.col("event_ts").alias("last_fail_ts"),
    )


def login_fail_consecutive(spark: SparkSession, base_dir: str) -> DataFrame:
    """In event-time order: two adjacent failures of a user less than two
    seconds apart; matches overlap."""
    pairs = consecutive_pairs(
        login_events(spark, base_dir),
        "user_id",
        ["event_ts", "seq"],
        "event_ts",
        _is_fail(),
        _is_fail(),
        FAIL_WITHIN_US,
        fields=["seq"],
    )
    return pairs.select(
        F.col("prev1.seq").alias("first_seq"),
        F.col("seq").alias("last_seq"),
        "user_id",
        F.timestamp_micros(F.col("prev1._t")).alias("first_fail_ts"),
        F.col("event_ts").alias("last_fail_ts"),
    )


def login_fail_consecutive_by_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The consecutive-failure pattern keyed by trimmed source address;
    ``users`` tells whether the two failures hit one account or two."""
    events = login_events(spark, base_dir).withColumn("ip", code("ip")).filter(F.col("ip").isNotNull())
    pairs = consecutive_pairs(
        events, "ip", ["event_ts", "seq"], "event_ts", _is_fail(), _is_fail(), FAIL_WITHIN_US, fields=["seq", "user_id"]
    )
    return pairs.select(
        F.col("prev1.seq").alias("first_seq"),
        F.col("seq").alias("last_seq"),
        "ip",
        F.timestamp_micros(F.col("prev1._t")).alias("first_fail_ts"),
        F.col("event_ts").alias("last_fail_ts"),
        F.when(F.col("prev1.user_id") == F.col("user_id"), F.lit(1)).otherwise(F.lit(2)).alias("users"),
    )


def login_takeover_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """fail, fail, success as three adjacent events of a user, the success
    less than ten seconds after the first failure."""
    events = login_events(spark, base_dir).withColumn("_fail", _is_fail())
    nb = with_neighbours(events, "user_id", ["event_ts", "seq"], "event_ts", ["_fail", "_t", "seq"], back=2)
    matched = nb.filter(
        (F.col("_code") == F.lit(SUCCESS))
        & F.col("prev1._fail")
        & F.col("prev2._fail")
        & (F.col("_t") - F.col("prev2._t") < F.lit(TAKEOVER_WITHIN_US))
    )
    return matched.select(
        F.col("prev2.seq").alias("first_seq"),
        F.col("seq").alias("success_seq"),
        "user_id",
        F.timestamp_micros(F.col("prev2._t")).alias("first_fail_ts"),
        F.col("event_ts").alias("success_ts"),
        F.col("ip").alias("success_ip"),
    )


def linked_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that are connected through the addresses they sign in from, so that
    the fraud team can review them together.

    Only addresses with more successes than failures link accounts: attackers try
    many accounts from one address. Accounts without any link are left out.
    """
    logins = read_table(spark, base_dir, "gateway_logins").select("user_id", code("ip").alias("ip"), code("event_type").alias("event")).filter("ip != ''")
    count = lambda event: F.count(F.when(F.col("event") == event, 1))
    each = logins.groupBy("ip", "user_id").agg(count(SUCCESS).alias("successes"), count(FAIL).alias("fails"))
    trusted = each.groupBy("ip").agg(F.sum("successes").alias("all_successes"), F.sum("fails").alias("all_fails")).filter("all_successes > all_fails")
    signed_in = each.filter("successes > 0").join(trusted, "ip").select("user_id", "ip")
    groups = linked_groups(signed_in, "user_id", "ip")
    addresses = signed_in.join(groups, "user_id").select("group_id", "ip").distinct().groupBy("group_id").agg(F.count("*").alias("addresses"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("accounts")).filter("accounts > 1")
    return groups.join(sizes.join(addresses, "group_id"), "group_id").select("user_id", "group_id", "accounts", "addresses")


# ---------------------------------------------------------------- reference SQL

_ORDERED = """
e AS (SELECT *, trim(event_type) AS code FROM logins),
o AS (SELECT *, lag(code) OVER w AS p_code, lag(ts) OVER w AS p_ts, lag(seq) OVER w AS p_seq,
             lag(code, 2) OVER w AS p2_code, lag(ts, 2) OVER w AS p2_ts, lag(seq, 2) OVER w AS p2_seq
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
"""

LOGIN_FAIL_PAIRS_SQL = """
WITH e AS (SELECT *, trim(event_type) AS code FROM logins),
o AS (SELECT *, lag(code) OVER w AS p_code, lag(ts) OVER w AS p_ts
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY arrival_ts, seq))
SELECT seq AS alert_seq, user_id, make_timestamp(p_ts * 1000000) AS first_fail_ts,
       make_timestamp(ts * 1000000) AS last_fail_ts
FROM o WHERE code = 'fail' AND p_code = 'fail' AND abs(ts - p_ts) < 2
"""

LOGIN_FAIL_CONSECUTIVE_SQL = f"""
WITH {_ORDERED}
SELECT p_seq AS first_seq, seq AS last_seq, user_id, make_timestamp(p_ts * 1000000) AS first_fail_ts,
       make_timestamp(ts * 1000000) AS last_fail_ts
FROM o WHERE code = 'fail' AND p_code = 'fail' AND ts - p_ts < 2
"""

LOGIN_FAIL_CONSECUTIVE_BY_IP_SQL = """
WITH e AS (SELECT *, trim(event_type) AS code, trim(ip) AS tip FROM logins WHERE ip IS NOT NULL),
o AS (SELECT *, lag(code) OVER w AS p_code, lag(ts) OVER w AS p_ts, lag(seq) OVER w AS p_seq,
             lag(user_id) OVER w AS p_user
      FROM e WINDOW w AS (PARTITION BY tip ORDER BY ts, seq))
SELECT p_seq AS first_seq, seq AS last_seq, tip AS ip, make_timestamp(p_ts * 1000000) AS first_fail_ts,
       make_timestamp(ts * 1000000) AS last_fail_ts, CASE WHEN p_user = user_id THEN 1 ELSE 2 END AS users
FROM o WHERE code = 'fail' AND p_code = 'fail' AND ts - p_ts < 2
"""

LOGIN_TAKEOVER_PATTERN_SQL = f"""
WITH {_ORDERED}
SELECT p2_seq AS first_seq, seq AS success_seq, user_id, make_timestamp(p2_ts * 1000000) AS first_fail_ts,
       make_timestamp(ts * 1000000) AS success_ts, ip AS success_ip
FROM o WHERE code = 'success' AND p_code = 'fail' AND p2_code = 'fail' AND ts - p2_ts < 10
"""

# Bursts need a fold; the recursive query walks each user's events in order
# carrying the open burst (anchor time, first, last, failures).
LOGIN_FAIL_BURSTS_SQL = """
WITH RECURSIVE e AS (
  SELECT user_id, ts, trim(event_type) = 'fail' AS fail,
         row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS i
  FROM logins),
walk AS (
  SELECT user_id, i, CASE WHEN fail THEN ts END AS anchor, CASE WHEN fail THEN ts END AS first_t,
         CASE WHEN fail THEN ts END AS last_t, CASE WHEN fail THEN 1 ELSE 0 END AS cnt,
         NULL::BIGINT AS emit_first, NULL::BIGINT AS emit_last, NULL::BIGINT AS emit_cnt
  FROM e WHERE i = 1
  UNION ALL
  SELECT n.user_id, n.i,
    CASE WHEN w.cnt > 0 AND n.ts <= w.anchor + 2 THEN (CASE WHEN n.fail THEN w.anchor END)
         WHEN n.fail THEN n.ts END,
    CASE WHEN w.cnt > 0 AND n.ts <= w.anchor + 2 THEN (CASE WHEN n.fail THEN w.first_t END)
         WHEN n.fail THEN n.ts END,
    CASE WHEN w.cnt > 0 AND n.ts <= w.anchor + 2 THEN (CASE WHEN n.fail THEN n.ts END)
         WHEN n.fail THEN n.ts END,
    CASE WHEN w.cnt > 0 AND n.ts <= w.anchor + 2 THEN (CASE WHEN n.fail THEN w.cnt + 1 ELSE 0 END)
         WHEN n.fail THEN 1 ELSE 0 END,
    CASE WHEN w.cnt >= 2 AND n.ts > w.anchor + 2 THEN w.first_t END,
    CASE WHEN w.cnt >= 2 AND n.ts > w.anchor + 2 THEN w.last_t END,
    CASE WHEN w.cnt >= 2 AND n.ts > w.anchor + 2 THEN w.cnt END
  FROM walk w JOIN e n ON n.user_id = w.user_id AND n.i = w.i + 1),
last_state AS (
  SELECT w.* FROM walk w JOIN (SELECT user_id, max(i) AS i FROM e GROUP BY user_id) m USING (user_id, i))
SELECT user_id, make_timestamp(emit_first * 1000000) AS first_fail_ts,
       make_timestamp(emit_last * 1000000) AS last_fail_ts, emit_cnt::BIGINT AS fails
FROM walk WHERE emit_cnt IS NOT NULL
UNION ALL
SELECT user_id, make_timestamp(first_t * 1000000), make_timestamp(last_t * 1000000), cnt::BIGINT
FROM last_state WHERE cnt >= 2
"""

LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE l AS (SELECT user_id, trim(ip) AS ip, trim(event_type) AS e FROM gateway_logins WHERE trim(ip) <> ''),
t AS (SELECT ip FROM l GROUP BY ip HAVING count(*) FILTER (WHERE e = 'success') > count(*) FILTER (WHERE e = 'fail')),
s AS (SELECT DISTINCT user_id, ip FROM l JOIN t USING (ip) WHERE e = 'success'),
p AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM s a JOIN s b USING (ip)),
r AS (SELECT a, b FROM p UNION SELECT r.a, p.b FROM r JOIN p ON p.a = r.b),
g AS (SELECT a AS user_id, min(b) AS group_id, count(*) AS accounts FROM r GROUP BY a),
n AS (SELECT group_id, count(DISTINCT ip) AS addresses FROM g JOIN s USING (user_id) GROUP BY group_id)
SELECT user_id, group_id, accounts, addresses FROM g JOIN n USING (group_id) WHERE accounts > 1
"""
