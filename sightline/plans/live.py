"""Jobs over live shows: clean sessions, hours on air, live-day streaks,
overlapping restarts, audiences and peak concurrency.

Rows of ``live_sessions`` with an equal session_id are copies; they are
removed with a shuffle on session_id alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.columns import (
    MICROS_PER_DAY, day_of, hour_start, hours_between, micros_between, month_of, seconds_between)
from sightline.operators.intervals import covered_seconds_per_hour, overlapping_pairs, peak_concurrency
from sightline.plans.watch import WATCH_VIEWS_CTE, watch_views_of
from sightline.sources.tables import read_table

SESSION_COLUMNS = ["session_id", "streamer_id", "started_at", "ended_at", "category", "device", "title"]


def sessions_of(raw: DataFrame) -> DataFrame:
    """One row per session_id."""
    return raw.dropDuplicates(["session_id"])


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_of(read_table(spark, data_dir, "live_sessions"))


def _closed_hours() -> F.Column:
    """Show length in hours when it ended and not before it started, else null."""
    return F.when(F.col("ended_at") >= F.col("started_at"), hours_between("started_at", "ended_at"))


def clean_live_sessions_of(raw: DataFrame) -> DataFrame:
    minutes = seconds_between("started_at", "ended_at") / 60.0
    return (sessions_of(raw).select(*SESSION_COLUMNS)
            .withColumn("unclosed", F.col("ended_at").isNull())
            .withColumn("bad_end", F.coalesce(F.col("ended_at") < F.col("started_at"), F.lit(False)))
            .withColumn("live_minutes", F.when(F.col("ended_at") >= F.col("started_at"), minutes)))


def clean_live_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per show with its length and quality flags."""
    return clean_live_sessions_of(read_table(spark, data_dir, "live_sessions", declared=True))


CLEAN_LIVE_SESSIONS_SQL = """
SELECT session_id, streamer_id, started_at, ended_at, category, device, title,
       ended_at IS NULL AS unclosed, COALESCE(ended_at < started_at, false) AS bad_end,
       CASE WHEN ended_at >= started_at
            THEN date_diff('microsecond', started_at, ended_at) / 60000000.0 END AS live_minutes
FROM (SELECT DISTINCT * FROM live_sessions)
"""


def streamer_live_hours_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows, hours on air, unclosed and badly ended shows per streamer and month."""
    return (_sessions(spark, data_dir)
            .groupBy("streamer_id", month_of("started_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_sessions"),
                 F.coalesce(F.sum(_closed_hours()), F.lit(0.0)).alias("live_hours"),
                 F.count(F.when(F.col("ended_at").isNull(), 1)).alias("n_unclosed"),
                 F.count(F.when(F.col("ended_at") < F.col("started_at"), 1)).alias("n_bad_end")))


STREAMER_LIVE_HOURS_MONTHLY_SQL = """
SELECT streamer_id, strftime(started_at, '%Y-%m') AS month, COUNT(*) AS n_sessions,
       COALESCE(SUM(CASE WHEN ended_at >= started_at
                         THEN date_diff('microsecond', started_at, ended_at) / 3600000000.0 END), 0.0) AS live_hours,
       COUNT(*) FILTER (WHERE ended_at IS NULL) AS n_unclosed,
       COUNT(*) FILTER (WHERE ended_at < started_at) AS n_bad_end
FROM (SELECT DISTINCT * FROM live_sessions) GROUP BY 1, 2
"""


def streamer_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live days per streamer and month and the longest run of consecutive live days.

    Runs are found as gaps-and-islands: within a (streamer, month) the day
    minus its rank is constant along a run.  A window partition holds at
    most the days of one month.
    """
    days = (read_table(spark, data_dir, "live_sessions")
            .select("streamer_id", day_of("started_at").alias("_day")).distinct()
            .withColumn("month", month_of("_day")))
    rank = F.row_number().over(Window.partitionBy("streamer_id", "month").orderBy("_day"))
    runs = (days.withColumn("_run", F.date_sub("_day", rank))
            .groupBy("streamer_id", "month", "_run")
            .agg(F.count(F.lit(1)).alias("_len"), F.min("_day").alias("_first"), F.max("_day").alias("_last")))
    return runs.groupBy("streamer_id", "month").agg(
        F.sum("_len").cast("bigint").alias("n_live_days"),
        F.max("_len").cast("int").alias("longest_streak"),
        F.min("_first").alias("first_day"),
        F.max("_last").alias("last_day"))


STREAMER_ACTIVE_DAYS_SQL = """
WITH d AS (SELECT DISTINCT streamer_id, CAST(started_at AS DATE) AS day FROM live_sessions),
g AS (SELECT *, strftime(day, '%Y-%m') AS month,
             day - CAST(ROW_NUMBER() OVER (PARTITION BY streamer_id, strftime(day, '%Y-%m') ORDER BY day)
                        AS INTEGER) AS grp
      FROM d),
r AS (SELECT streamer_id, month, grp, COUNT(*) AS len FROM g GROUP BY 1, 2, 3)
SELECT a.streamer_id, a.month, a.n_live_days, CAST(b.longest AS INTEGER) AS longest_streak,
       a.first_day, a.last_day
FROM (SELECT streamer_id, month, COUNT(*) AS n_live_days, MIN(day) AS first_day, MAX(day) AS last_day
      FROM g GROUP BY 1, 2) a
JOIN (SELECT streamer_id, month, MAX(len) AS longest FROM r GROUP BY 1, 2) b
  ON a.streamer_id = b.streamer_id AND a.month = b.month
"""


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of shows of one streamer whose on-air times share time."""
    closed = _sessions(spark, data_dir).filter(F.col("ended_at") >= F.col("started_at"))
    return overlapping_pairs(closed, "streamer_id", "session_id", "started_at", "ended_at")


OVERLAPPING_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT session_id, streamer_id, started_at, ended_at FROM live_sessions
           WHERE ended_at >= started_at)
SELECT a.streamer_id, a.session_id AS session_a, b.session_id AS session_b,
       date_diff('microsecond', greatest(a.started_at, b.started_at), least(a.ended_at, b.ended_at))
         / 1000000.0 AS overlap_seconds
FROM s a JOIN s b ON a.streamer_id = b.streamer_id AND a.session_id < b.session_id
 AND greatest(a.started_at, b.started_at) < least(a.ended_at, b.ended_at)
"""


def session_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewings, viewers, guest devices and viewer minutes of every show."""
    views = (watch_views_of(read_table(spark, data_dir, "watch_logs"))
             .filter(F.col("session_id").isNotNull()))
    per_session = views.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_views"),
        F.count_distinct("user_id").alias("n_viewers"),
        F.count_distinct(F.when(F.col("user_id").isNull(), F.col("device_id"))).alias("n_guest_devices"),
        (F.coalesce(F.sum("watch_seconds"), F.lit(0.0)) / 60.0).alias("viewer_minutes"))
    shows = _sessions(spark, data_dir).select("session_id", "streamer_id")
    zero = F.lit(0).cast("bigint")
    return shows.join(per_session, "session_id", "left").select(
        "session_id", "streamer_id",
        F.coalesce("n_views", zero).alias("n_views"),
        F.coalesce("n_viewers", zero).alias("n_viewers"),
        F.coalesce("n_guest_devices", zero).alias("n_guest_devices"),
        F.coalesce("viewer_minutes", F.lit(0.0)).alias("viewer_minutes"))


SESSION_AUDIENCE_SQL = "WITH " + WATCH_VIEWS_CTE + """,
s AS (SELECT DISTINCT session_id, streamer_id FROM live_sessions),
a AS (SELECT session_id, COUNT(*) AS n_views, COUNT(DISTINCT user_id) AS n_viewers,
             COUNT(DISTINCT CASE WHEN user_id IS NULL THEN device_id END) AS n_guest_devices,
             COALESCE(SUM(watch_seconds), 0.0) / 60.0 AS vm
      FROM views WHERE session_id IS NOT NULL GROUP BY 1)
SELECT s.session_id, s.streamer_id, COALESCE(a.n_views, 0) AS n_views,
       COALESCE(a.n_viewers, 0) AS n_viewers, COALESCE(a.n_guest_devices, 0) AS n_guest_devices,
       COALESCE(a.vm, 0.0) AS viewer_minutes
FROM s LEFT JOIN a ON a.session_id = s.session_id
"""


def session_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most simultaneous viewings of each show and the first instant it was reached."""
    views = (watch_views_of(read_table(spark, data_dir, "watch_logs"))
             .filter(F.col("session_id").isNotNull() & F.col("watch_seconds").isNotNull()))
    return peak_concurrency(views, "session_id", "enter_at", "leave_at")


SESSION_PEAK_CONCURRENCY_SQL = "WITH " + WATCH_VIEWS_CTE + """,
v AS (SELECT * FROM views WHERE session_id IS NOT NULL AND watch_seconds IS NOT NULL),
ev AS (SELECT session_id, enter_at AS t, 1 AS d FROM v
       UNION ALL SELECT session_id, leave_at AS t, -1 AS d FROM v),
agg AS (SELECT session_id, t, SUM(d) AS d FROM ev GROUP BY 1, 2),
lv AS (SELECT session_id, t, SUM(d) OVER (PARTITION BY session_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS lvl
       FROM agg),
pk AS (SELECT session_id, MAX(lvl) AS p FROM lv GROUP BY 1)
SELECT pk.session_id, CAST(pk.p AS BIGINT) AS peak_viewers, MIN(lv.t) AS peak_at
FROM lv JOIN pk ON lv.session_id = pk.session_id AND lv.lvl = pk.p
GROUP BY pk.session_id, pk.p
"""


def sessions_without_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows that no watch event names.  The log side is reduced to its distinct
    session ids (combined map-side) before the anti-join."""
    watched = (read_table(spark, data_dir, "watch_logs").select("session_id")
               .filter(F.col("session_id").isNotNull()).distinct())
    return (_sessions(spark, data_dir).select("session_id", "streamer_id", "started_at", "ended_at")
            .join(watched, "session_id", "left_anti"))


SESSIONS_WITHOUT_VIEWERS_SQL = """
SELECT DISTINCT session_id, streamer_id, started_at, ended_at FROM live_sessions s
WHERE NOT EXISTS (SELECT 1 FROM watch_logs w WHERE w.session_id = s.session_id)
"""


def new_streamer_activation(spark: SparkSession, data_dir: str, span_start: str = "2026-03-01",
                            span_end: str = "2026-06-01") -> DataFrame:
    """For streamers signed in [span_start, span_end): first show after signing,
    whole days until it, whether it came within 7 days, and shows in 30 days."""
    signed = (read_table(spark, data_dir, "streamers")
              .filter((F.col("signed_at") >= F.lit(span_start).cast("timestamp_ntz"))
                      & (F.col("signed_at") < F.lit(span_end).cast("timestamp_ntz")))
              .select("streamer_id", "signed_at"))
    shows = _sessions(spark, data_dir).select("session_id", "streamer_id", "started_at")
    after = F.col("started_at") >= F.col("signed_at")
    joined = signed.join(shows, "streamer_id", "left")
    firsts = joined.groupBy("streamer_id", "signed_at").agg(
        F.min(F.when(after, F.col("started_at"))).alias("first_show_at"),
        F.count_distinct(F.when(after & (micros_between("signed_at", "started_at") < 30 * MICROS_PER_DAY),
                                F.col("session_id"))).alias("n_sessions_30d"))
    gap = micros_between("signed_at", "first_show_at")
    return firsts.select(
        "streamer_id", "signed_at", "first_show_at",
        F.floor(gap / F.lit(float(MICROS_PER_DAY))).cast("int").alias("days_to_first_show"),
        F.coalesce(gap < 7 * MICROS_PER_DAY, F.lit(False)).alias("live_within_7d"),
        "n_sessions_30d")


NEW_STREAMER_ACTIVATION_SQL = """
WITH st AS (SELECT streamer_id, signed_at FROM streamers
            WHERE signed_at >= TIMESTAMP '2026-03-01' AND signed_at < TIMESTAMP '2026-06-01'),
s AS (SELECT DISTINCT session_id, streamer_id, started_at FROM live_sessions),
f AS (SELECT st.streamer_id, st.signed_at,
             MIN(s.started_at) FILTER (WHERE s.started_at >= st.signed_at) AS first_show_at,
             COUNT(DISTINCT s.session_id) FILTER (WHERE s.started_at >= st.signed_at
                 AND s.started_at < st.signed_at + INTERVAL 30 DAY) AS n30
      FROM st LEFT JOIN s ON s.streamer_id = st.streamer_id GROUP BY 1, 2)
SELECT streamer_id, signed_at, first_show_at,
       CAST(floor(date_diff('microsecond', signed_at, first_show_at) / 86400000000.0) AS INTEGER)
         AS days_to_first_show,
       COALESCE(first_show_at < signed_at + INTERVAL 7 DAY, false) AS live_within_7d,
       n30 AS n_sessions_30d
FROM f
"""


def category_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows, streamers and hours on air per show category and month, with each
    category's share of the month's hours (a window over the month's few
    category rows, after aggregation)."""
    per_cat = (_sessions(spark, data_dir)
               .groupBy(month_of("started_at").alias("month"), "category")
               .agg(F.count(F.lit(1)).alias("n_sessions"),
                    F.count_distinct("streamer_id").alias("n_streamers"),
                    F.coalesce(F.sum(_closed_hours()), F.lit(0.0)).alias("live_hours")))
    month_total = F.sum("live_hours").over(Window.partitionBy("month"))
    return per_cat.withColumn("hours_share", F.when(month_total != 0, F.col("live_hours") / month_total))


CATEGORY_SHARE_MONTHLY_SQL = """
WITH a AS (SELECT strftime(started_at, '%Y-%m') AS month, category, COUNT(*) AS n_sessions,
                  COUNT(DISTINCT streamer_id) AS n_streamers,
                  COALESCE(SUM(CASE WHEN ended_at >= started_at
                      THEN date_diff('microsecond', started_at, ended_at) / 3600000000.0 END), 0.0) AS live_hours
           FROM (SELECT DISTINCT * FROM live_sessions) GROUP BY 1, 2)
SELECT *, live_hours / NULLIF(SUM(live_hours) OVER (PARTITION BY month), 0) AS hours_share FROM a
"""


def streamer_merged_live_hours_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours on air per streamer and calendar month with overlapping shows merged.

    Unlike ``streamer_live_hours_monthly`` (which counts every show in full
    in the month it started), time covered by two overlapping restarts
    counts once, and a show crossing midnight at a month's end counts in
    each month for the time that falls in it.  Only shows with an end not
    before their start take part.
    """
    closed = _sessions(spark, data_dir).filter(F.col("ended_at") >= F.col("started_at"))
    per_hour = covered_seconds_per_hour(closed, "streamer_id", "started_at", "ended_at")
    return (per_hour.groupBy("streamer_id", month_of(hour_start("hour")).alias("month"))
            .agg((F.sum("covered_seconds") / 3600.0).alias("live_hours")))


STREAMER_MERGED_LIVE_HOURS_MONTHLY_SQL = """
WITH s AS (SELECT DISTINCT session_id, streamer_id, started_at, ended_at FROM live_sessions
           WHERE ended_at > started_at),
o AS (SELECT *, MAX(ended_at) OVER (PARTITION BY streamer_id ORDER BY started_at, ended_at, session_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM s),
g AS (SELECT *, SUM(CASE WHEN reach IS NULL OR started_at > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY streamer_id ORDER BY started_at, ended_at, session_id
                        ROWS UNBOUNDED PRECEDING) AS island FROM o),
i AS (SELECT streamer_id, island, MIN(started_at) AS a, MAX(ended_at) AS b FROM g GROUP BY 1, 2),
m AS (SELECT streamer_id, a, b,
             unnest(generate_series(date_trunc('month', a), date_trunc('month', b), INTERVAL 1 MONTH)) AS ms
      FROM i)
SELECT streamer_id, strftime(ms, '%Y-%m') AS month,
       SUM(date_diff('microsecond', greatest(a, ms), least(b, ms + INTERVAL 1 MONTH))) / 3600000000.0 AS live_hours
FROM m WHERE least(b, ms + INTERVAL 1 MONTH) > greatest(a, ms)
GROUP BY 1, 2
"""
