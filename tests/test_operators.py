"""Operators against brute-force Python versions on small hand-built rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from sightline.operators import profile
from sightline.operators.intervals import open_at_each_hour, overlapping_pairs, peak_concurrency
from sightline.operators.selection import top_k_sum
from sightline.operators.sessionize import assign_visits
from sightline.operators.topk import top_k_per_group

BASE = dt.datetime(2026, 3, 1)
MINUTE = dt.timedelta(minutes=1)
MICRO = dt.timedelta(microseconds=1)


def _ts_frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_visits_split_only_on_gaps_over_thirty_minutes(spark):
    rnd = random.Random(1)
    rows = []
    for user in (1, 2, 3):
        t = BASE + dt.timedelta(minutes=rnd.randint(0, 50))
        for i in range(60):
            rows.append((user, t, i))
            if rnd.random() < 0.1:
                rows.append((user, t, 1000 + i))  # same instant
            step = rnd.choice([30 * MINUTE, 30 * MINUTE + MICRO, 30 * MINUTE - MICRO, 5 * MINUTE,
                               3 * 60 * MINUTE, 0 * MINUTE])
            t = t + step
    df = _ts_frame(spark, rows, "user_id bigint, event_at timestamp_ntz, k int")
    got = {(r.user_id, r.k): r.visit_no for r in assign_visits(df, "user_id", "event_at").collect()}
    expected = {}
    for user in (1, 2, 3):
        events = sorted((r for r in rows if r[0] == user), key=lambda r: r[1])
        visit, prev = 0, None
        for _, t, k in events:
            if prev is None or t - prev > 30 * MINUTE:
                visit += 1
            expected[(user, k)] = visit
            prev = t
    assert got == expected


def _brute_peak(intervals):
    valid = [(s, e) for s, e in intervals if e >= s]
    instants = sorted({s for s, _ in valid} | {e for _, e in valid})
    best = None
    for t in instants:
        n = sum(1 for s, e in valid if s <= t < e)
        if best is None or n > best[0]:
            best = (n, t)
    return best


def test_peak_concurrency_matches_brute_force(spark):
    rnd = random.Random(2)
    rows, by_key = [], {}
    for key in range(6):
        for _ in range(rnd.randint(1, 40)):
            s = BASE + dt.timedelta(seconds=rnd.randint(0, 3 * 3600))
            e = s + dt.timedelta(seconds=rnd.choice([0, 0, 1, 30, 60, 600, 5000]))
            rows.append((key, s, e))
            by_key.setdefault(key, []).append((s, e))
    rows.append((99, BASE, BASE))  # only an empty interval: peak 0 at its instant
    by_key[99] = [(BASE, BASE)]
    df = _ts_frame(spark, rows, "k int, s timestamp_ntz, e timestamp_ntz")
    got = {r.k: (r.peak_viewers, r.peak_at) for r in peak_concurrency(df, "k", "s", "e").collect()}
    assert got == {k: _brute_peak(v) for k, v in by_key.items()}


def test_overlapping_pairs_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(80):
        g = rnd.randint(1, 3)
        s = BASE + dt.timedelta(minutes=rnd.randint(0, 600))
        e = s + dt.timedelta(minutes=rnd.choice([0, 1, 30, 59, 60, 61, 240, 2000]))
        rows.append((g, i, s, e))
    rows += [(9, 1000, BASE, BASE + MINUTE), (9, 1001, BASE + MINUTE, BASE + 2 * MINUTE),
             (9, 1002, BASE, BASE + MINUTE)]  # touching and identical shows
    df = _ts_frame(spark, rows, "g int, sid int, s timestamp_ntz, e timestamp_ntz")
    got = sorted((r.g, r.session_a, r.session_b, r.overlap_seconds)
                 for r in overlapping_pairs(df, "g", "sid", "s", "e").collect())
    expected = []
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[1] < b[1]:
                lo, hi = max(a[2], b[2]), min(a[3], b[3])
                if lo < hi:
                    expected.append((a[0], a[1], b[1], (hi - lo).total_seconds()))
    assert got == sorted(expected)


def test_top_k_sum_matches_sorting(spark):
    rnd = random.Random(4)
    rows, groups = [], {}
    for g in range(8):
        n = rnd.randint(1, 60)
        values = [rnd.choice([rnd.randint(-10, 10), rnd.randint(0, 2 ** 55), 7, -2 ** 55]) for _ in range(n)]
        groups[g] = values
        rows += [(g, v) for v in values]
    df = spark.createDataFrame(rows, "g int, v bigint")

    def k_of(n):
        return F.pmod(n * 7, n + 3) + 1

    for broadcast in (False, True):
        got = {r.g: (r.n, r.k, r.top_sum) for r in top_k_sum(df, ["g"], "v", k_of, broadcast).collect()}
        for g, values in groups.items():
            n = len(values)
            kk = min((n * 7) % (n + 3) + 1, n)
            assert got[g] == (n, kk, sum(sorted(values, reverse=True)[:kk]))


def test_open_at_each_hour_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(50):
        s = BASE + dt.timedelta(minutes=rnd.randint(0, 600))
        e = s + dt.timedelta(minutes=rnd.choice([0, 5, 60, 61, 180]))
        rows.append((i, rnd.randint(1, 4), s, e))
    rows.append((999, 1, BASE + dt.timedelta(hours=2), BASE + dt.timedelta(hours=3)))  # on the hour marks
    df = spark.createDataFrame(rows, "i int, u int, s timestamp_ntz, e timestamp_ntz")
    got = {r.hour_start: (r.n_open, r.n_users) for r in open_at_each_hour(df, "s", "e", {"n_users": "u"}).collect()}
    lo = min(r[2] for r in rows).replace(minute=0, second=0, microsecond=0)
    hi = max(r[3] for r in rows).replace(minute=0, second=0, microsecond=0)
    expected, h = {}, lo
    while h <= hi:
        open_rows = [r for r in rows if r[2] <= h < r[3]]
        expected[h] = (len(open_rows), len({r[1] for r in open_rows}))
        h += dt.timedelta(hours=1)
    assert got == expected


def test_top_k_per_group_breaks_ties_without_gaps(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 3, 9), ("a", 4, 1), ("b", 1, None)],
                               "g string, id int, v int")
    got = [(r.g, r.id, r.pos) for r in top_k_per_group(
        df, ["g"], [F.col("v").desc_nulls_last(), F.col("id")], 3).orderBy("g", "pos").collect()]
    assert got == [("a", 3, 1), ("a", 1, 2), ("a", 2, 3), ("b", 1, 1)]


def test_profiles_of_empty_and_null_heavy_tables(spark):
    empty = spark.createDataFrame([], "a bigint, b string")
    assert [tuple(r) for r in profile.column_profile(empty).collect()] == [("a", 0, 0, 0), ("b", 0, 0, 0)]
    df = spark.createDataFrame([(1, " X"), (1, "x "), (None, None), (2, "\t"), (2, "\t")], "a bigint, b string")
    rows = {r.column_name: tuple(r)[1:] for r in profile.folded_column_profile(df).collect()}
    assert rows == {"a": (5, 1, 2, 2, 0), "b": (5, 1, 3, 2, 2)}
    dist = {r.value: (r.n, r.share) for r in profile.value_distribution(df, "b").collect()}
    assert dist == {" X": (1, 0.2), "x ": (1, 0.2), None: (1, 0.2), "\t": (2, 0.4)}
    dups = {(r.a, r.b): r.n for r in profile.duplicate_keys(df, ["a", "b"]).collect()}
    assert dups == {(2, "\t"): 2}
    rep = profile.repeated_rows(df, "t").first()
    assert (rep.n_rows, rep.n_distinct, rep.n_repeated, rep.n_key_values) == (5, 4, 1, 2)
    assert profile.value_distribution(empty, "b").count() == 0


def test_covered_seconds_merge_overlaps_per_hour(spark):
    from sightline.operators.intervals import covered_seconds_per_hour
    rnd = random.Random(6)
    rows = []
    for i in range(60):
        s = BASE + dt.timedelta(minutes=rnd.randint(0, 300), seconds=rnd.randint(0, 59))
        e = s + dt.timedelta(minutes=rnd.choice([0, 1, 20, 60, 61, 200]))
        rows.append((rnd.randint(1, 3), s, e))
    df = spark.createDataFrame(rows, "g int, s timestamp_ntz, e timestamp_ntz")
    got = {(r.g, r.hour): r.covered_seconds for r in covered_seconds_per_hour(df, "g", "s", "e").collect()}
    expected = {}
    epoch = dt.datetime(1970, 1, 1)
    for g in {r[0] for r in rows}:
        seconds = set()
        for gg, s, e in rows:
            if gg == g:
                t = s
                while t < e:
                    seconds.add(t)
                    t += dt.timedelta(seconds=1)
        for t in seconds:
            hour = int((t - epoch).total_seconds() // 3600)
            expected[(g, hour)] = expected.get((g, hour), 0) + 1.0
    assert got == expected


def test_column_profile_distinct_counts_match_spark_for_every_type(spark):
    import datetime as dt
    from decimal import Decimal
    schema = ("f double, t timestamp_ntz, d date, b binary, a array<string>, m decimal(10,2), "
              "flag boolean, s string, nothing int")
    t0 = dt.datetime(2026, 3, 29, 2, 30)
    rows = [
        (0.0, t0, dt.date(2026, 1, 1), b"\x00\xff", ["a, b"], Decimal("1.50"), True, "x", None),
        (-0.0, t0 + dt.timedelta(microseconds=1), dt.date(2026, 1, 1), b"\x00\xff", ["a", "b"],
         Decimal("1.5"), False, "x", None),
        (float("nan"), t0, dt.date(1969, 12, 31), b"\xff", None, None, None, None, None),
        (float("nan"), None, None, None, ["a", "b"], Decimal("-0.01"), True, "", None),
        (None, t0 - dt.timedelta(days=30000), dt.date(2026, 1, 2), b"", [], Decimal("0"), None, "X", None),
    ]
    df = spark.createDataFrame(rows, schema)
    got = {r.column_name: (r.n_rows, r.n_null, r.n_distinct) for r in profile.column_profile(df).collect()}
    expected = {c: (5, 5 - n_nonnull, n_distinct) for c, n_nonnull, n_distinct in
                [(c, df.filter(F.col(c).isNotNull()).count(), df.agg(F.count_distinct(c)).first()[0])
                 for c in df.columns]}
    assert got == expected
    assert got["f"][2] == 2 and got["a"][2] == 3 and got["nothing"] == (5, 5, 0)
