"""Declared schemas of the business tables.

Reading with a declared schema keeps a job's types stable when a file is
missing a column or a writer changes a type, and lets streaming sources start
without inferring.
"""

from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _schema(
    ("user_id", T.LongType()), ("registered_at", _NTZ), ("account_type", T.StringType()),
    ("platform", T.StringType()), ("reg_channel", T.StringType()), ("gender", T.StringType()),
    ("birth_year", T.IntegerType()), ("region_code", T.StringType()),
    ("nickname", T.StringType()), ("signature", T.StringType()))

AGENCIES = _schema(
    ("agency_id", T.LongType()), ("agency_name", T.StringType()), ("region_code", T.StringType()),
    ("tier", T.StringType()), ("founded_on", T.DateType()))

STREAMERS = _schema(
    ("streamer_id", T.LongType()), ("agency_id", T.LongType()), ("signed_at", _NTZ),
    ("category", T.StringType()), ("level", T.IntegerType()), ("status", T.StringType()),
    ("revenue_share", T.DoubleType()))

GIFT_CATALOG = _schema(
    ("gift_id", T.LongType()), ("gift_name", T.StringType()), ("price_coins", T.IntegerType()),
    ("category", T.StringType()), ("online_at", _NTZ), ("offline_at", _NTZ))

LIVE_SESSIONS = _schema(
    ("session_id", T.LongType()), ("streamer_id", T.LongType()), ("started_at", _NTZ),
    ("ended_at", _NTZ), ("category", T.StringType()), ("device", T.StringType()),
    ("title", T.StringType()))

WATCH_LOGS = _schema(
    ("watch_id", T.LongType()), ("action", T.StringType()), ("user_id", T.LongType()),
    ("device_id", T.StringType()), ("streamer_id", T.LongType()), ("session_id", T.LongType()),
    ("event_at", _NTZ), ("logged_at", _NTZ), ("platform", T.StringType()),
    ("client_ver", T.StringType()))

GIFT_SENDS = _schema(
    ("txn_id", T.LongType()), ("sender_id", T.LongType()), ("streamer_id", T.LongType()),
    ("session_id", T.LongType()), ("gift_id", T.LongType()), ("quantity", T.IntegerType()),
    ("unit_coins", T.IntegerType()), ("channel", T.StringType()), ("sent_at", _NTZ))

RECHARGES = _schema(
    ("order_no", T.StringType()), ("user_id", T.LongType()), ("status", T.StringType()),
    ("amount", T.DecimalType(12, 2)), ("coins", T.LongType()), ("pay_channel", T.StringType()),
    ("platform", T.StringType()), ("status_at", _NTZ))

FOLLOWS = _schema(
    ("user_id", T.LongType()), ("streamer_id", T.LongType()), ("action", T.StringType()),
    ("acted_at", _NTZ), ("source", T.StringType()))

BUSINESS_SCHEMAS = {
    "accounts": ACCOUNTS,
    "agencies": AGENCIES,
    "streamers": STREAMERS,
    "gift_catalog": GIFT_CATALOG,
    "live_sessions": LIVE_SESSIONS,
    "watch_logs": WATCH_LOGS,
    "gift_sends": GIFT_SENDS,
    "recharges": RECHARGES,
    "follows": FOLLOWS,
}

BUSINESS_TABLES = tuple(BUSINESS_SCHEMAS)
