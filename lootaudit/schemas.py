"""Declared schemas of the eight game tables and their constraints.

The constraints are the ones a constrained relational load would enforce:
NOT NULL columns, one primary key per table (none for device_accounts),
foreign keys to ``users`` and ``probability_disclosure``, two value lists
and maximum text lengths in characters.  Parquet enforces none of them, so
``operators.quality`` reports them and ``plans.storage`` quarantines rows
that break them.
"""

from __future__ import annotations

from pyspark.sql import types as T

from lootaudit import vocabulary as V

_L = T.LongType()
_S = T.StringType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _struct(
        ("user_id", _L), ("signup_date", T.DateType()), ("country", _S), ("platform", _S)
    ),
    "payments": _struct(
        ("payment_id", _L),
        ("user_id", _L),
        ("payment_time", T.TimestampNTZType()),
        ("amount", T.DecimalType(12, 0)),
        ("product_id", _S),
        ("product_type", _S),
        ("device_id", _S),
        ("payment_method", _S),
        ("is_refunded", T.BooleanType()),
        ("refund_time", T.TimestampNTZType()),
    ),
    "probability_disclosure": _struct(
        ("banner_id", _L),
        ("item_grade", _S),
        ("disclosed_probability", T.DecimalType(6, 4)),
        ("pity_threshold", T.IntegerType()),
        ("banner_type", _S),
    ),
    "gacha_results": _struct(
        ("gacha_id", _L),
        ("user_id", _L),
        ("banner_id", _L),
        ("gacha_time", T.TimestampNTZType()),
        ("item_grade", _S),
        ("pity_count", T.IntegerType()),
    ),
    "onboarding_events": _struct(
        ("event_id", _L), ("user_id", _L), ("event_type", _S), ("event_time", T.TimestampNTZType())
    ),
    "device_accounts": _struct(("device_id", _S), ("user_id", _L), ("linked_date", T.DateType())),
    "login_sessions": _struct(
        ("session_id", _L),
        ("user_id", _L),
        ("login_date", T.DateType()),
        ("session_duration_min", T.IntegerType()),
    ),
    "ground_truth_labels": _struct(
        ("user_id", _L),
        ("is_abnormal_payment", T.BooleanType()),
        ("is_probability_distorted_banner", T.BooleanType()),
    ),
}

# Parents are loaded before children.
TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# NOT NULL columns, primary-key columns excluded (the key rule covers them).
NOT_NULL: dict[str, tuple[str, ...]] = {
    "users": ("signup_date",),
    "payments": ("user_id", "payment_time", "amount"),
    "probability_disclosure": ("disclosed_probability", "pity_threshold"),
    "gacha_results": ("user_id", "banner_id", "gacha_time", "pity_count"),
    "onboarding_events": ("user_id", "event_time"),
    "device_accounts": ("device_id", "user_id"),
    "login_sessions": ("user_id", "login_date"),
    "ground_truth_labels": (),
}

PRIMARY_KEY: dict[str, str | None] = {
    "users": "user_id",
    "payments": "payment_id",
    "probability_disclosure": "banner_id",
    "gacha_results": "gacha_id",
    "onboarding_events": "event_id",
    "device_accounts": None,
    "login_sessions": "session_id",
    "ground_truth_labels": "user_id",
}

# (table, column) -> (parent table, parent column)
FOREIGN_KEYS: dict[tuple[str, str], tuple[str, str]] = {
    ("payments", "user_id"): ("users", "user_id"),
    ("gacha_results", "user_id"): ("users", "user_id"),
    ("gacha_results", "banner_id"): ("probability_disclosure", "banner_id"),
    ("onboarding_events", "user_id"): ("users", "user_id"),
    ("device_accounts", "user_id"): ("users", "user_id"),
    ("login_sessions", "user_id"): ("users", "user_id"),
    ("ground_truth_labels", "user_id"): ("users", "user_id"),
}

VALUE_LISTS: dict[tuple[str, str], tuple[str, ...]] = {
    ("payments", "product_type"): V.PRODUCT_TYPES,
    ("probability_disclosure", "banner_type"): V.BANNER_TYPES,
}

# Maximum text length in characters.
MAX_LENGTH: dict[tuple[str, str], int] = {
    ("users", "country"): 10,
    ("users", "platform"): 20,
    ("payments", "product_id"): 50,
    ("payments", "product_type"): 10,
    ("payments", "device_id"): 20,
    ("payments", "payment_method"): 20,
    ("probability_disclosure", "item_grade"): 10,
    ("probability_disclosure", "banner_type"): 10,
    ("gacha_results", "item_grade"): 10,
    ("onboarding_events", "event_type"): 20,
    ("device_accounts", "device_id"): 20,
}

# Columns that define a payment apart from its refund state.
PAYMENT_IDENTITY = (
    "user_id",
    "payment_time",
    "amount",
    "product_id",
    "product_type",
    "device_id",
    "payment_method",
)
