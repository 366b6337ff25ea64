"""Jobs over the watch log: viewers entering and leaving rooms.

The log is large, arrives late and out of order, and repeats rows.  Rows with
an equal (watch_id, action) are copies, so per-viewing values are merged with
``max`` inside one map-side combined aggregation: copies collapse before the
shuffle, and no separate de-duplication pass is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions.columns import (
    MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND, day_of,
    epoch_micros, fold_or_unknown, micros_between, month_of, seconds_between)
from sightline.operators.intervals import floor_div, open_at_each_hour
from sightline.operators.sessionize import assign_visits
from sightline.operators.topk import top_k, top_k_per_group
from sightline.sources.tables import read_table

ACTIONS = ("enter", "leave")

WATCH_COLUMNS = ["watch_id", "action", "user_id", "device_id", "streamer_id", "session_id",
                 "event_at", "logged_at", "platform", "client_ver"]


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_logs")


# --------------------------------------------------------------------------- clean events

def flagged_watch_events(logs: DataFrame) -> DataFrame:
    """Rows with a known action, repeated ones included, flagged as late
    (received more than 24 hours after the client clock) or skewed (client
    clock after the receipt time)."""
    delay = micros_between("event_at", "logged_at")
    return (logs.filter(F.col("action").isin(*ACTIONS)).select(*WATCH_COLUMNS)
            .withColumn("is_late", F.coalesce(delay > MICROS_PER_DAY, F.lit(False)))
            .withColumn("is_skewed", F.coalesce(F.col("event_at") > F.col("logged_at"), F.lit(False))))


def split_watch_events(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): the distinct flagged rows with a known action (see
    ``flagged_watch_events``); rows with any other action go to quarantine."""
    known = F.col("action").isin(*ACTIONS)
    return flagged_watch_events(logs).distinct(), logs.filter(~known | F.col("action").isNull())


def clean_watch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean watch event table: distinct known-action rows with late/skew flags."""
    return split_watch_events(read_table(spark, data_dir, "watch_logs", declared=True))[0]


CLEAN_WATCH_EVENTS_SQL = """
SELECT DISTINCT watch_id, action, user_id, device_id, streamer_id, session_id, event_at, logged_at,
       platform, client_ver,
       COALESCE(date_diff('microsecond', event_at, logged_at) > 86400000000, false) AS is_late,
       COALESCE(event_at > logged_at, false) AS is_skewed
FROM watch_logs WHERE action IN ('enter', 'leave')
"""


# --------------------------------------------------------------------------- viewings

VIEW_FIELDS = ("user_id", "device_id", "streamer_id", "session_id", "platform", "event_at")


def view_state_of(logs: DataFrame) -> DataFrame:
    """Mergeable per-watch_id state: which events were seen and the fields of each.

    Copies of a (watch_id, action) row are equal, so ``max`` picks the one
    value per event; merging states of several batches with the same
    aggregation gives the state of their union (see ``merge_view_states``).
    """
    enter = F.col("action") == "enter"
    leave = F.col("action") == "leave"

    def on(flag: Column, name: str) -> Column:
        return F.max(F.when(flag, F.col(name)))

    return (logs.filter(F.col("action").isin(*ACTIONS))
            .groupBy("watch_id")
            .agg(F.bool_or(enter).alias("_has_enter"), F.bool_or(leave).alias("_has_leave"),
                 *[on(enter, f).alias(f"_e_{f}") for f in VIEW_FIELDS],
                 *[on(leave, f).alias(f"_l_{f}") for f in VIEW_FIELDS]))


def merge_view_states(states: DataFrame) -> DataFrame:
    """Merge view states of several batches into one row per watch_id."""
    return states.groupBy("watch_id").agg(
        F.bool_or("_has_enter").alias("_has_enter"), F.bool_or("_has_leave").alias("_has_leave"),
        *[F.max(f"_{side}_{f}").alias(f"_{side}_{f}") for side in ("e", "l") for f in VIEW_FIELDS])


def views_from_state(state: DataFrame) -> DataFrame:
    """Viewing rows from merged view states."""
    def pick(name: str) -> Column:
        return F.when(F.col("_has_enter"), F.col(f"_e_{name}")).otherwise(F.col(f"_l_{name}")).alias(name)

    seconds = seconds_between("_e_event_at", "_l_event_at")
    return state.select(
        "watch_id", pick("user_id"), pick("device_id"), pick("streamer_id"),
        F.coalesce("_e_session_id", "_l_session_id").alias("session_id"),
        pick("platform"),
        F.col("_e_event_at").alias("enter_at"),
        F.col("_l_event_at").alias("leave_at"),
        F.when(seconds >= 0, seconds).alias("watch_seconds"),
        (F.coalesce("_has_enter", F.lit(False)) & F.coalesce("_has_leave", F.lit(False))).alias("complete"))


def watch_views_of(logs: DataFrame) -> DataFrame:
    """One row per watch_id pairing its enter and leave events.

    Fields come from the enter row (from the leave row when there is no
    enter row); session_id falls back to the leave row's when the enter
    row's is null.  watch_seconds is null unless both events exist and the
    leave is not before the enter.  One map-side combined aggregation.
    """
    return views_from_state(view_state_of(logs))


def watch_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """One viewing row per watch_id with its watch time."""
    return watch_views_of(_logs(spark, data_dir))


# Viewings as a SQL common table expression (``views``) for the oracles.
WATCH_VIEWS_CTE = """
views AS (
  WITH d AS (SELECT DISTINCT * FROM watch_logs WHERE action IN ('enter', 'leave')),
       e AS (SELECT * FROM d WHERE action = 'enter'),
       l AS (SELECT * FROM d WHERE action = 'leave')
  SELECT COALESCE(e.watch_id, l.watch_id) AS watch_id,
         CASE WHEN e.watch_id IS NOT NULL THEN e.user_id ELSE l.user_id END AS user_id,
         CASE WHEN e.watch_id IS NOT NULL THEN e.device_id ELSE l.device_id END AS device_id,
         CASE WHEN e.watch_id IS NOT NULL THEN e.streamer_id ELSE l.streamer_id END AS streamer_id,
         COALESCE(e.session_id, l.session_id) AS session_id,
         CASE WHEN e.watch_id IS NOT NULL THEN e.platform ELSE l.platform END AS platform,
         e.event_at AS enter_at, l.event_at AS leave_at,
         CASE WHEN l.event_at >= e.event_at
              THEN date_diff('microsecond', e.event_at, l.event_at) / 1000000.0 END AS watch_seconds,
         (e.watch_id IS NOT NULL AND l.watch_id IS NOT NULL) AS complete
  FROM e FULL OUTER JOIN l ON e.watch_id = l.watch_id)
"""

WATCH_VIEWS_SQL = "WITH " + WATCH_VIEWS_CTE + " SELECT * FROM views"


# --------------------------------------------------------------------------- arrival quality

def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: raw and distinct rows, late, minutes-late and skewed rows."""
    logs = _logs(spark, data_dir)
    copies = logs.groupBy(*WATCH_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    delay = micros_between("event_at", "logged_at")
    return copies.groupBy(day_of("event_at").alias("event_day")).agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count(F.when(delay > MICROS_PER_DAY, 1)).alias("n_late"),
        F.count(F.when((delay > MICROS_PER_MINUTE) & (delay <= MICROS_PER_DAY), 1)).alias("n_minutes_late"),
        F.count(F.when(F.col("event_at") > F.col("logged_at"), 1)).alias("n_skewed"),
        (F.max(delay) / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"))


LATE_EVENT_REPORT_SQL = """
WITH g AS (SELECT watch_id, action, user_id, device_id, streamer_id, session_id, event_at, logged_at,
                  platform, client_ver, COUNT(*) AS copies,
                  date_diff('microsecond', event_at, logged_at) AS d
           FROM watch_logs GROUP BY ALL)
SELECT CAST(event_at AS DATE) AS event_day, CAST(SUM(copies) AS BIGINT) AS n_rows,
       COUNT(*) AS n_distinct,
       COUNT(*) FILTER (WHERE d > 86400000000) AS n_late,
       COUNT(*) FILTER (WHERE d > 60000000 AND d <= 86400000000) AS n_minutes_late,
       COUNT(*) FILTER (WHERE event_at > logged_at) AS n_skewed,
       MAX(d) / 3600000000.0 AS max_delay_hours
FROM g GROUP BY 1
"""


# --------------------------------------------------------------------------- activity

def daily_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: distinct users, guest devices, viewings entered and distinct rows."""
    rows = _logs(spark, data_dir).select("watch_id", "action", "user_id", "device_id", "event_at").distinct()
    return rows.groupBy(day_of("event_at").alias("day")).agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct(F.when(F.col("user_id").isNull(), F.col("device_id"))).alias("n_guest_devices"),
        F.count_distinct(F.when(F.col("action") == "enter", F.col("watch_id"))).alias("n_views"),
        F.count(F.lit(1)).alias("n_events"))


DAILY_ACTIVE_VIEWERS_SQL = """
SELECT CAST(event_at AS DATE) AS day, COUNT(DISTINCT user_id) AS n_users,
       COUNT(DISTINCT CASE WHEN user_id IS NULL THEN device_id END) AS n_guest_devices,
       COUNT(DISTINCT CASE WHEN action = 'enter' THEN watch_id END) AS n_views,
       COUNT(*) AS n_events
FROM (SELECT DISTINCT * FROM watch_logs) GROUP BY 1
"""


def approx_daily_active_viewers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """``daily_active_viewers`` users and guest devices estimated with HyperLogLog++
    sketches, which merge map-side and need no shuffle by user or device."""
    logs = _logs(spark, data_dir)
    return logs.groupBy(day_of("event_at").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
        F.approx_count_distinct(F.when(F.col("user_id").isNull(), F.col("device_id")), rsd)
        .alias("n_guest_devices"))


def monthly_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event month: distinct users, those registered that month, distinct devices."""
    logs = _logs(spark, data_dir).withColumn("month", month_of("event_at"))
    registered = read_table(spark, data_dir, "accounts").select(
        "user_id", month_of("registered_at").alias("_reg_month"))
    users = (logs.filter(F.col("user_id").isNotNull()).select("month", "user_id").distinct()
             .join(registered, "user_id", "left")
             .groupBy("month").agg(
                 F.count(F.lit(1)).alias("n_users"),
                 F.count(F.when(F.col("_reg_month") == F.col("month"), 1)).alias("n_new_users")))
    devices = logs.groupBy("month").agg(F.count_distinct("device_id").alias("n_devices"))
    zero = F.lit(0).cast("bigint")
    return devices.join(users, "month", "left").select(
        "month", F.coalesce("n_users", zero).alias("n_users"),
        F.coalesce("n_new_users", zero).alias("n_new_users"), "n_devices")


MONTHLY_ACTIVE_VIEWERS_SQL = """
WITH w AS (SELECT strftime(event_at, '%Y-%m') AS month, user_id, device_id FROM watch_logs),
u AS (SELECT DISTINCT w.month, w.user_id, strftime(a.registered_at, '%Y-%m') AS reg_month
      FROM w LEFT JOIN accounts a ON a.user_id = w.user_id WHERE w.user_id IS NOT NULL),
x AS (SELECT month, COUNT(DISTINCT user_id) AS n_users,
             COUNT(DISTINCT CASE WHEN reg_month = month THEN user_id END) AS n_new_users
      FROM u GROUP BY 1),
m AS (SELECT month, COUNT(DISTINCT device_id) AS n_devices FROM w GROUP BY 1)
SELECT m.month, COALESCE(x.n_users, 0) AS n_users, COALESCE(x.n_new_users, 0) AS n_new_users, m.n_devices
FROM m LEFT JOIN x ON x.month = m.month
"""


def registration_cohort_retention(spark: SparkSession, data_dir: str,
                                  first_day: str = "2026-03-01",
                                  last_day: str = "2026-05-31") -> DataFrame:
    """Share of each registration day's accounts active 1, 7 and 30 days later.

    Activity is reduced to distinct (user, day) pairs before joining the
    cohort, so the join moves at most one row per user and day.  A count is
    null when its target day lies after the last event day of the log.
    """
    logs = _logs(spark, data_dir)
    cohort = (read_table(spark, data_dir, "accounts")
              .select("user_id", day_of("registered_at").alias("cohort_day"))
              .filter(F.col("cohort_day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))))
    active = (logs.filter(F.col("user_id").isNotNull())
              .select("user_id", day_of("event_at").alias("_day")).distinct())
    lags = (1, 7, 30)
    hits = (cohort.join(active, "user_id")
            .withColumn("_lag", F.datediff("_day", "cohort_day"))
            .filter(F.col("_lag").isin(*lags))
            .groupBy("cohort_day")
            .agg(*[F.count(F.when(F.col("_lag") == n, 1)).alias(f"_hit{n}") for n in lags]))
    sizes = cohort.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("n_registered"))
    last_event_day = logs.agg(F.max(day_of("event_at"))).scalar()
    out = sizes.join(hits, "cohort_day", "left")
    retained = {n: F.when(F.date_add("cohort_day", n) <= last_event_day,
                          F.coalesce(F.col(f"_hit{n}"), F.lit(0)).cast("bigint")) for n in lags}
    return out.select(
        "cohort_day", "n_registered",
        *[retained[n].alias(f"retained_d{n}") for n in lags],
        *[(retained[n] / F.col("n_registered")).alias(f"rate_d{n}") for n in lags])


REGISTRATION_COHORT_RETENTION_SQL = """
WITH c AS (SELECT user_id, CAST(registered_at AS DATE) AS d FROM accounts
           WHERE CAST(registered_at AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'),
act AS (SELECT DISTINCT user_id, CAST(event_at AS DATE) AS ad FROM watch_logs WHERE user_id IS NOT NULL),
lst AS (SELECT MAX(CAST(event_at AS DATE)) AS ld FROM watch_logs),
r AS (SELECT c.d, COUNT(DISTINCT c.user_id) AS n_registered,
             COUNT(DISTINCT CASE WHEN act.ad = c.d + 1 THEN c.user_id END) AS r1,
             COUNT(DISTINCT CASE WHEN act.ad = c.d + 7 THEN c.user_id END) AS r7,
             COUNT(DISTINCT CASE WHEN act.ad = c.d + 30 THEN c.user_id END) AS r30
      FROM c LEFT JOIN act ON act.user_id = c.user_id GROUP BY c.d),
z AS (SELECT d, n_registered,
             CASE WHEN d + 1 <= ld THEN r1 END AS retained_d1,
             CASE WHEN d + 7 <= ld THEN r7 END AS retained_d7,
             CASE WHEN d + 30 <= ld THEN r30 END AS retained_d30
      FROM r, lst)
SELECT d AS cohort_day, n_registered, retained_d1, retained_d7, retained_d30,
       retained_d1 / n_registered AS rate_d1, retained_d7 / n_registered AS rate_d7,
       retained_d30 / n_registered AS rate_d30
FROM z
"""


def watch_time_per_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewings and watch time per logged-in user and enter day."""
    views = watch_views_of(_logs(spark, data_dir))
    return (views.filter(F.col("user_id").isNotNull() & F.col("enter_at").isNotNull())
            .groupBy("user_id", day_of("enter_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_views"),
                 F.count_distinct("streamer_id").alias("n_streamers"),
                 F.coalesce(F.sum("watch_seconds"), F.lit(0.0)).alias("watch_seconds"),
                 F.count(F.when(F.col("watch_seconds").isNull(), 1)).alias("n_open")))


WATCH_TIME_PER_USER_DAY_SQL = "WITH " + WATCH_VIEWS_CTE + """
SELECT user_id, CAST(enter_at AS DATE) AS day, COUNT(*) AS n_views,
       COUNT(DISTINCT streamer_id) AS n_streamers,
       COALESCE(SUM(watch_seconds), 0.0) AS watch_seconds,
       COUNT(*) FILTER (WHERE watch_seconds IS NULL) AS n_open
FROM views WHERE user_id IS NOT NULL AND enter_at IS NOT NULL GROUP BY 1, 2
"""


def user_visits(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each logged-in user's events split into visits at silences over ``gap_minutes``."""
    events = (_logs(spark, data_dir).filter(F.col("user_id").isNotNull())
              .select("watch_id", "action", "user_id", "event_at", "streamer_id").distinct())
    visits = assign_visits(events, "user_id", "event_at", gap_minutes * MICROS_PER_MINUTE)
    return visits.groupBy("user_id", "visit_no").agg(
        F.min("event_at").alias("visit_start"), F.max("event_at").alias("visit_end"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("streamer_id").alias("n_streamers"),
        F.count_distinct("watch_id").alias("n_views"))


USER_VISITS_SQL = """
WITH e AS (SELECT DISTINCT * FROM watch_logs WHERE user_id IS NOT NULL),
g AS (SELECT *, LAG(event_at) OVER w AS prev FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY event_at, watch_id, action)),
s AS (SELECT *, CASE WHEN prev IS NULL OR date_diff('microsecond', prev, event_at) > 1800000000
                     THEN 1 ELSE 0 END AS st FROM g),
v AS (SELECT *, SUM(st) OVER (PARTITION BY user_id ORDER BY event_at, watch_id, action
                              ROWS UNBOUNDED PRECEDING) AS visit_no FROM s)
SELECT user_id, CAST(visit_no AS INTEGER) AS visit_no, MIN(event_at) AS visit_start,
       MAX(event_at) AS visit_end, COUNT(*) AS n_events,
       COUNT(DISTINCT streamer_id) AS n_streamers, COUNT(DISTINCT watch_id) AS n_views
FROM v GROUP BY 1, 2
"""


def guest_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's viewings entered by guests."""
    enters = _logs(spark, data_dir).filter(F.col("action") == "enter")
    return (enters.groupBy(day_of("event_at").alias("day"))
            .agg(F.count_distinct("watch_id").alias("n_views"),
                 F.count_distinct(F.when(F.col("user_id").isNull(), F.col("watch_id"))).alias("n_guest_views"))
            .withColumn("guest_share", F.col("n_guest_views") / F.col("n_views")))


GUEST_SHARE_DAILY_SQL = """
SELECT CAST(event_at AS DATE) AS day, COUNT(DISTINCT watch_id) AS n_views,
       COUNT(DISTINCT CASE WHEN user_id IS NULL THEN watch_id END) AS n_guest_views,
       COUNT(DISTINCT CASE WHEN user_id IS NULL THEN watch_id END) / COUNT(DISTINCT watch_id) AS guest_share
FROM watch_logs WHERE action = 'enter' GROUP BY 1
"""


def platform_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewings, viewers and devices per day and normalized client platform."""
    enters = _logs(spark, data_dir).filter(F.col("action") == "enter")
    return (enters.groupBy(day_of("event_at").alias("day"), fold_or_unknown("platform").alias("platform"))
            .agg(F.count_distinct("watch_id").alias("n_views"),
                 F.count_distinct("user_id").alias("n_users"),
                 F.count_distinct("device_id").alias("n_devices")))


# Labels trimmed of spaces and tabs and lower-cased, null or empty as 'unknown'.
def fold_sql(col: str) -> str:
    f = f"lower(trim({col}, ' ' || chr(9)))"
    return f"CASE WHEN {f} IS NULL OR {f} = '' THEN 'unknown' ELSE {f} END"


PLATFORM_MIX_DAILY_SQL = f"""
SELECT CAST(event_at AS DATE) AS day, {fold_sql('platform')} AS platform,
       COUNT(DISTINCT watch_id) AS n_views, COUNT(DISTINCT user_id) AS n_users,
       COUNT(DISTINCT device_id) AS n_devices
FROM watch_logs WHERE action = 'enter' GROUP BY 1, 2
"""


def hourly_concurrent_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewings, users and streamers open at the start of every hour of the range."""
    views = watch_views_of(_logs(spark, data_dir)).filter(F.col("watch_seconds").isNotNull())
    return open_at_each_hour(views, "enter_at", "leave_at",
                             {"n_open_users": "user_id", "n_open_streamers": "streamer_id"})


HOURLY_CONCURRENT_VIEWERS_SQL = "WITH " + WATCH_VIEWS_CTE + """,
v AS (SELECT * FROM views WHERE watch_seconds IS NOT NULL),
r AS (SELECT date_trunc('hour', MIN(enter_at)) AS lo, date_trunc('hour', MAX(leave_at)) AS hi FROM v),
h AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM r WHERE lo IS NOT NULL)
SELECT h.hour_start, COUNT(v.watch_id) AS n_open, COUNT(DISTINCT v.user_id) AS n_open_users,
       COUNT(DISTINCT v.streamer_id) AS n_open_streamers
FROM h LEFT JOIN v ON v.enter_at <= h.hour_start AND h.hour_start < v.leave_at
GROUP BY 1
"""


def viewer_favorite_streamer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each viewer's most watched streamer (ties to the lower id) and its share."""
    views = watch_views_of(_logs(spark, data_dir))
    per_pair = (views.filter(F.col("user_id").isNotNull() & F.col("watch_seconds").isNotNull())
                .groupBy("user_id", "streamer_id")
                # Whole microseconds add up exactly, so equal watch times tie.
                .agg(F.sum(F.round(F.col("watch_seconds") * MICROS_PER_SECOND).cast("bigint")).alias("_ws")))
    best = per_pair.groupBy("user_id").agg(
        F.max(F.struct(F.col("_ws"), (-F.col("streamer_id")).alias("_neg"),
                       F.col("streamer_id"))).alias("_best"),
        F.sum("_ws").alias("_total"),
        F.count(F.lit(1)).alias("n_streamers"))
    return (best.filter(F.col("_total") > 0)
            .select("user_id", F.col("_best.streamer_id").alias("streamer_id"),
                    (F.col("_best._ws") / MICROS_PER_SECOND).alias("watch_seconds"),
                    (F.col("_best._ws") / F.col("_total")).alias("share"), "n_streamers"))


VIEWER_FAVORITE_STREAMER_SQL = "WITH " + WATCH_VIEWS_CTE + """,
s AS (SELECT user_id, streamer_id, SUM(CAST(round(watch_seconds * 1000000) AS BIGINT)) AS ws FROM views
      WHERE user_id IS NOT NULL AND watch_seconds IS NOT NULL GROUP BY 1, 2),
t AS (SELECT user_id, SUM(ws) AS tot, COUNT(*) AS n FROM s GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ws DESC, streamer_id) AS rn FROM s)
SELECT r.user_id, r.streamer_id, r.ws / 1000000 AS watch_seconds, r.ws / t.tot AS share, t.n AS n_streamers
FROM r JOIN t ON t.user_id = r.user_id WHERE rn = 1 AND t.tot > 0
"""


def top_streamers_by_viewers_monthly(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k streamers with most distinct logged-in entering viewers per month."""
    enters = _logs(spark, data_dir).filter(F.col("action") == "enter")
    counts = enters.groupBy(month_of("event_at").alias("month"), "streamer_id").agg(
        F.count_distinct("user_id").alias("n_viewers"))
    ranked = top_k_per_group(counts, ["month"], [F.col("n_viewers").desc(), F.col("streamer_id").asc()], k)
    return ranked.select("month", "pos", "streamer_id", "n_viewers")


TOP_STREAMERS_BY_VIEWERS_MONTHLY_SQL = """
WITH a AS (SELECT strftime(event_at, '%Y-%m') AS month, streamer_id, COUNT(DISTINCT user_id) AS n_viewers
           FROM watch_logs WHERE action = 'enter' GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY n_viewers DESC, streamer_id) AS pos FROM a)
SELECT month, CAST(pos AS INTEGER) AS pos, streamer_id, n_viewers FROM r WHERE pos <= 10
"""


def audience_overlap_top_streamers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Shared audience and Jaccard index for every pair of the k largest audiences.

    Audiences are distinct (streamer, user) pairs.  Restricted to the k top
    streamers, a user holds at most k of them, so the self-join on user
    yields at most k*(k-1)/2 pairs per user whatever the data size; the pair
    list itself comes from the k ids (a bounded array), not from a join.
    """
    logs = _logs(spark, data_dir)
    sizes = logs.groupBy("streamer_id").agg(F.count_distinct("user_id").alias("_n"))
    top = top_k(sizes, [F.col("_n").desc(), F.col("streamer_id").asc()], k)
    top_ids = F.broadcast(top.select("streamer_id"))
    members = (logs.filter(F.col("user_id").isNotNull()).select("streamer_id", "user_id")
               .join(top_ids, "streamer_id").distinct())
    a = members.select(F.col("user_id"), F.col("streamer_id").alias("streamer_a"))
    b = members.select(F.col("user_id"), F.col("streamer_id").alias("streamer_b"))
    shared = (a.join(b, "user_id").filter(F.col("streamer_a") < F.col("streamer_b"))
              .groupBy("streamer_a", "streamer_b").agg(F.count(F.lit(1)).alias("n_shared")))
    pairs = (top.agg(F.array_sort(F.collect_list(F.struct("streamer_id", "_n"))).alias("_ids"))
             .select(F.explode(F.flatten(F.transform(
                 "_ids", lambda x: F.transform(F.filter("_ids", lambda y: y["streamer_id"] > x["streamer_id"]),
                                               lambda y: F.struct(x["streamer_id"].alias("streamer_a"),
                                                                  y["streamer_id"].alias("streamer_b"),
                                                                  x["_n"].alias("_na"), y["_n"].alias("_nb"))))))
                     .alias("_p"))
             .select("_p.*"))
    n_shared = F.coalesce(F.col("n_shared"), F.lit(0).cast("bigint"))
    return (pairs.join(shared, ["streamer_a", "streamer_b"], "left")
            .select("streamer_a", "streamer_b", n_shared.alias("n_shared"),
                    F.try_divide(n_shared, F.col("_na") + F.col("_nb") - n_shared).cast("double").alias("jaccard")))


AUDIENCE_OVERLAP_TOP_STREAMERS_SQL = """
WITH a AS (SELECT DISTINCT streamer_id, user_id FROM watch_logs WHERE user_id IS NOT NULL),
sz AS (SELECT streamer_id, COUNT(DISTINCT user_id) AS n FROM watch_logs GROUP BY 1),
top AS (SELECT * FROM sz ORDER BY n DESC, streamer_id LIMIT 20),
pairs AS (SELECT x.streamer_id AS sa, y.streamer_id AS sb, x.n AS na, y.n AS nb
          FROM top x JOIN top y ON x.streamer_id < y.streamer_id),
sh AS (SELECT a1.streamer_id AS sa, a2.streamer_id AS sb, COUNT(*) AS ns
       FROM a a1 JOIN a a2 ON a1.user_id = a2.user_id AND a1.streamer_id < a2.streamer_id
       GROUP BY 1, 2)
SELECT sa AS streamer_a, sb AS streamer_b, COALESCE(ns, 0) AS n_shared,
       COALESCE(ns, 0) / NULLIF(na + nb - COALESCE(ns, 0), 0) AS jaccard
FROM pairs LEFT JOIN sh USING (sa, sb)
"""


def approx_watch_time_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 viewing length per streamer from mergeable quantile
    sketches (rank error at most n / ``accuracy``), plus the exact viewing count."""
    views = watch_views_of(_logs(spark, data_dir)).filter(F.col("watch_seconds").isNotNull())
    q = views.groupBy("streamer_id").agg(
        F.count(F.lit(1)).alias("n_views"),
        F.percentile_approx("watch_seconds", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("streamer_id", "n_views", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def viewer_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged-in viewer: devices and client platforms used, viewings, and
    the first and last event time, to spot shared or hopping devices."""
    logs = _logs(spark, data_dir).filter(F.col("user_id").isNotNull())
    return logs.groupBy("user_id").agg(
        F.count_distinct("device_id").alias("n_devices"),
        F.count_distinct(fold_or_unknown("platform")).alias("n_platforms"),
        F.count_distinct("watch_id").alias("n_views"),
        F.min("event_at").alias("first_event_at"),
        F.max("event_at").alias("last_event_at"))


VIEWER_DEVICES_SQL = f"""
SELECT user_id, COUNT(DISTINCT device_id) AS n_devices, COUNT(DISTINCT {fold_sql('platform')}) AS n_platforms,
       COUNT(DISTINCT watch_id) AS n_views, MIN(event_at) AS first_event_at, MAX(event_at) AS last_event_at
FROM watch_logs WHERE user_id IS NOT NULL GROUP BY 1
"""


def guest_device_reuse(spark: SparkSession, data_dir: str, min_days: int = 2) -> DataFrame:
    """Guest devices seen on at least ``min_days`` event days, and whether
    someone later logs in on them.

    Per device: guest event days and viewings, the first and last guest
    event, and the first logged-in event on the same device after its first
    guest event (ties to the smaller user id).  Guest events are reduced to
    one row per device by a map-side combined aggregation; logged-in events
    meet that one-row-per-device summary in an equi-join on the device, so a
    device with a huge share of events is split by adaptive skew handling
    instead of being gathered into one task.
    """
    logs = _logs(spark, data_dir).select("user_id", "device_id", "watch_id", "event_at")
    guests = (logs.filter(F.col("user_id").isNull())
              .groupBy("device_id").agg(
                  F.count_distinct(day_of("event_at")).alias("n_guest_days"),
                  F.count_distinct("watch_id").alias("n_guest_views"),
                  F.min("event_at").alias("first_guest_at"),
                  F.max("event_at").alias("last_guest_at"))
              .filter(F.col("n_guest_days") >= min_days))
    logins = (logs.filter(F.col("user_id").isNotNull())
              .join(guests.select("device_id", "first_guest_at"), "device_id")
              .filter(F.col("event_at") > F.col("first_guest_at"))
              .groupBy("device_id")
              .agg(F.min(F.struct("event_at", "user_id")).alias("_login")))
    return (guests.join(logins, "device_id", "left")
            .select("device_id", "n_guest_days", "n_guest_views", "first_guest_at", "last_guest_at",
                    F.col("_login").isNotNull().alias("logged_in_later"),
                    F.col("_login.event_at").alias("first_login_at"),
                    F.col("_login.user_id").alias("first_login_user_id")))


GUEST_DEVICE_REUSE_SQL = """
WITH g AS (SELECT device_id, COUNT(DISTINCT CAST(event_at AS DATE)) AS n_guest_days,
                  COUNT(DISTINCT watch_id) AS n_guest_views, MIN(event_at) AS first_guest_at,
                  MAX(event_at) AS last_guest_at
           FROM watch_logs WHERE user_id IS NULL GROUP BY 1
           HAVING COUNT(DISTINCT CAST(event_at AS DATE)) >= 2),
l AS (SELECT g.device_id, w.event_at, w.user_id,
             ROW_NUMBER() OVER (PARTITION BY g.device_id ORDER BY w.event_at, w.user_id) AS rn
      FROM g JOIN watch_logs w ON w.device_id = g.device_id AND w.user_id IS NOT NULL
                              AND w.event_at > g.first_guest_at)
SELECT g.device_id, g.n_guest_days, g.n_guest_views, g.first_guest_at, g.last_guest_at,
       l.device_id IS NOT NULL AS logged_in_later, l.event_at AS first_login_at,
       l.user_id AS first_login_user_id
FROM g LEFT JOIN l ON l.device_id = g.device_id AND l.rn = 1
"""


def weekly_viewer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active logged-in viewers per week, split into new, kept and returned ones, and those lost since the week before.

    Each user's weeks are looked at in order: the one before tells how the user
    came, the one after whether the user stayed.
    """
    weeks = (_logs(spark, data_dir).filter("user_id IS NOT NULL AND event_at IS NOT NULL")
             .select("user_id", F.trunc(day_of("event_at"), "week").alias("week")).distinct())
    in_order = Window.partitionBy("user_id").orderBy("week")
    before, after = F.lag("week").over(in_order), F.lead("week").over(in_order)
    following = F.date_add("week", 7)
    kinds = weeks.select("week", following.alias("_following"),
                         F.when(before.isNull(), "new").when(F.date_add(before, 7) == F.col("week"), "kept")
                         .otherwise("returned").alias("_kind"),
                         (after.isNull() | (after > following)).alias("_leaves"))
    active = kinds.groupBy("week").agg(
        F.count(F.lit(1)).alias("n_active"),
        *[F.count(F.when(F.col("_kind") == k, 1)).alias(f"n_{k}") for k in ("new", "kept", "returned")],
        F.count(F.when(F.col("_leaves"), 1)).alias("_leaving"))
    grid = (active.agg(F.min("week").alias("_first"), F.max("week").alias("_last")).filter("_first IS NOT NULL")
            .select(F.explode(F.expr("sequence(_first, _last, interval 7 days)")).alias("week")))
    counts = ["n_active", "n_new", "n_kept", "n_returned"]
    leaving = active.select(F.date_add("week", 7).alias("week"), F.col("_leaving").alias("n_lost"))
    return (grid.join(active.select("week", *counts), "week", "left").join(leaving, "week", "left")
            .select("week", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in (*counts, "n_lost")]))


WEEKLY_VIEWER_GROWTH_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_at) AS DATE) AS week
           FROM watch_logs WHERE user_id IS NOT NULL),
f AS (SELECT user_id, MIN(week) AS first_week FROM a GROUP BY 1),
w AS (SELECT CAST(UNNEST(generate_series(MIN(week), MAX(week), INTERVAL 7 DAY)) AS DATE) AS week FROM a),
n AS (SELECT a.week, COUNT(*) AS n_active, COUNT(*) FILTER (WHERE f.first_week = a.week) AS n_new,
             COUNT(p.user_id) AS n_kept
      FROM a JOIN f ON f.user_id = a.user_id
      LEFT JOIN a p ON p.user_id = a.user_id AND p.week = a.week - 7 GROUP BY 1),
l AS (SELECT p.week + 7 AS week, COUNT(*) AS n_lost FROM a p
      WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.user_id = p.user_id AND a.week = p.week + 7) GROUP BY 1)
SELECT w.week, COALESCE(n_active, 0) AS n_active, COALESCE(n_new, 0) AS n_new, COALESCE(n_kept, 0) AS n_kept,
       COALESCE(n_active - n_new - n_kept, 0) AS n_returned, COALESCE(n_lost, 0) AS n_lost
FROM w LEFT JOIN n ON n.week = w.week LEFT JOIN l ON l.week = w.week
"""


def lockstep_viewers(spark: SparkSession, data_dir: str, seconds: int = 10, min_shows: int = 3) -> DataFrame:
    """Pairs of users who enter at least ``min_shows`` of the same shows within ``seconds`` of each other."""
    entries = (watch_views_of(_logs(spark, data_dir))
               .filter("user_id is not null and session_id is not null and enter_at is not null")
               .select("user_id", "session_id", epoch_micros("enter_at").alias("at")).distinct())
    shows = entries.groupBy("user_id").agg(F.count_distinct("session_id").alias("n_shows"))
    # Who entered fewer shows than that can be in no pair.
    entries = entries.join(shows.filter(F.col("n_shows") >= min_shows).select("user_id"), "user_id")
    # Two entries that close lie in the same slice of time or in neighbouring ones, so a crowded show is many small groups.
    gap = seconds * MICROS_PER_SECOND
    part = floor_div(F.col("at"), max(gap, 1))
    first = entries.select("session_id", F.col("user_id").alias("a"), F.col("at").alias("a_at"),
                           F.explode(F.array(part, part + 1)).alias("part"))
    later = entries.select("session_id", F.col("user_id").alias("b"), F.col("at").alias("b_at"), part.alias("part"))
    together = (first.join(later, ["session_id", "part"])
                .filter((F.col("a") != F.col("b")) & F.col("b_at").between(F.col("a_at"), F.col("a_at") + gap))
                .select("session_id", F.least("a", "b").alias("user_a"), F.greatest("a", "b").alias("user_b")).distinct()
                .groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("n_together"))
                .filter(F.col("n_together") >= min_shows))
    for side in "ab":
        together = together.join(shows.select(F.col("user_id").alias(f"user_{side}"),
                                              F.col("n_shows").alias(f"n_shows_{side}")), f"user_{side}")
    return together.select("user_a", "user_b", "n_together", "n_shows_a", "n_shows_b",
                           (F.col("n_together") / F.least("n_shows_a", "n_shows_b")).alias("share"))


LOCKSTEP_VIEWERS_SQL = "WITH " + WATCH_VIEWS_CTE + """,
e AS (SELECT DISTINCT user_id, session_id, enter_at FROM views
      WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND enter_at IS NOT NULL),
s AS (SELECT user_id, COUNT(DISTINCT session_id) AS n FROM e GROUP BY 1),
t AS (SELECT a.user_id AS user_a, b.user_id AS user_b, COUNT(DISTINCT session_id) AS n_together
      FROM e a JOIN e b USING (session_id)
      WHERE a.user_id < b.user_id AND a.enter_at <= b.enter_at + INTERVAL 10 SECOND
        AND b.enter_at <= a.enter_at + INTERVAL 10 SECOND
      GROUP BY 1, 2 HAVING COUNT(DISTINCT session_id) >= 3)
SELECT user_a, user_b, n_together, a.n AS n_shows_a, b.n AS n_shows_b, n_together / least(a.n, b.n) AS share
FROM t JOIN s a ON a.user_id = user_a JOIN s b ON b.user_id = user_b
"""
