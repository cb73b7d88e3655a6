"""Declared schemas of the raw event logs and the typed tables made from them.

Inputs are always read with these schemas; nothing is inferred.
"""

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw logs as they are stored.
BEHAVIOR_LOG = _schema(("user_id", LongType()), ("item_id", LongType()),
                       ("category_id", IntegerType()), ("behavior", StringType()),
                       ("epoch_s", LongType()))
ACCESS_LOG_LINES = _schema(("seq", LongType()), ("line", StringType()))
MARKET_EVENTS = _schema(("user_id", StringType()), ("behavior", StringType()),
                        ("channel", StringType()), ("epoch_ms", LongType()))
AD_CLICKS = _schema(("user_id", LongType()), ("ad_id", LongType()),
                    ("province", StringType()), ("city", StringType()),
                    ("epoch_s", LongType()), ("seq", LongType()))
LOGIN_EVENTS = _schema(("user_id", LongType()), ("ip", StringType()),
                       ("event_type", StringType()), ("epoch_s", LongType()),
                       ("seq", LongType()))
ORDER_EVENTS = _schema(("order_id", LongType()), ("event_type", StringType()),
                       ("tx_id", StringType()), ("epoch_s", LongType()),
                       ("seq", LongType()))
LANDING_LINES = _schema(("source", StringType()), ("seq", LongType()),
                        ("line", StringType()))

RAW_TABLES = {
    "behavior_log": BEHAVIOR_LOG,
    "access_log_lines": ACCESS_LOG_LINES,
    "market_events": MARKET_EVENTS,
    "ad_clicks": AD_CLICKS,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "landing_lines": LANDING_LINES,
}

# Typed tables produced by ingestion.
USER_BEHAVIOR = _schema(("seq", LongType()), ("user_id", LongType()), ("item_id", LongType()),
                        ("category_id", IntegerType()), ("behavior", StringType()),
                        ("ts", TimestampType()))
ACCESS_EVENTS = _schema(("seq", LongType()), ("ip", StringType()), ("user_id", StringType()),
                        ("ts", TimestampType()), ("method", StringType()), ("url", StringType()))
AD_CLICK_EVENTS = _schema(("seq", LongType()), ("user_id", LongType()), ("ad_id", LongType()),
                          ("province", StringType()), ("city", StringType()),
                          ("ts", TimestampType()))
LOGIN_ATTEMPTS = _schema(("seq", LongType()), ("user_id", LongType()), ("ip", StringType()),
                         ("event_type", StringType()), ("ts", TimestampType()))
ORDER_ACTIONS = _schema(("seq", LongType()), ("order_id", LongType()),
                        ("event_type", StringType()), ("tx_id", StringType()),
                        ("ts", TimestampType()))
QUARANTINE = _schema(("source", StringType()), ("seq", LongType()), ("line", StringType()),
                     ("reason", StringType()))
