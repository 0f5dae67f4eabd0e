"""Declared schemas and column lists shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

PARAM_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("float_value", T.DoubleType()),
    T.StructField("double_value", T.DoubleType()),
])

EVENT_PARAMS = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", PARAM_VALUE),
]))

DEVICE = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("operating_system", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("language", T.StringType()),
])

GEO = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
])

# One raw analytics event as exported (without the export it came in).
RAW_EVENT = T.StructType([
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_params", EVENT_PARAMS),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("device", DEVICE),
    T.StructField("geo", GEO),
    T.StructField("event_bundle_sequence_id", T.LongType()),
])

# Parameter keys the fact build reads, with the type each is read as.
TEXT_PARAM_KEYS = ("page_location", "page_referrer", "Click_5", "Click_4", "Click_3", "Click_2", "Click_1")
INT_PARAM_KEYS = ("ga_session_id", "ga_session_number", "engagement_time_msec", "myCurrentOrderId")
DECLARED_PARAM_KEYS = TEXT_PARAM_KEYS + INT_PARAM_KEYS
CLICK_PIECES = ("Click_5", "Click_4", "Click_3", "Click_2", "Click_1")
PARAM_SLOTS = ("string_value", "int_value", "float_value", "double_value")

ORDER_COLUMNS = ("order_id", "customer_id", "store_id", "order_status", "login_status",
                 "member_type", "ordered_at")
SESSION_COLUMNS = ("order_id", "session_status", "party_size")

# Header names of the CSV dumps and the columns they become.
SNAPSHOT_HEADER_NAMES = {
    "orderId": "order_id",
    "customerId": "customer_id",
    "storeId": "store_id",
    "Status": "order_status",
    "login": "login_status",
    "memberType": "member_type",
    "orderedAt": "ordered_at",
    "sessionStatus": "session_status",
    "unique_customerId_count": "party_size",
}

SNAPSHOT_TYPES = {
    "order_id": T.LongType(),
    "customer_id": T.LongType(),
    "store_id": T.StringType(),
    "order_status": T.StringType(),
    "login_status": T.StringType(),
    "member_type": T.StringType(),
    "ordered_at": T.TimestampType(),
    "session_status": T.StringType(),
    "party_size": T.LongType(),
}

# The event fact table, in order.
FACT_SCHEMA = T.StructType([
    T.StructField("event_seq", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("page_location", T.StringType()),
    T.StructField("page_referrer", T.StringType()),
    T.StructField("engagement_time_msec", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("login_status", T.StringType()),
    T.StructField("session_status", T.StringType()),
    T.StructField("party_size", T.LongType()),
    T.StructField("css_path", T.StringType()),
    T.StructField("ga_session_number", T.LongType()),
    T.StructField("uri", T.StringType()),
    T.StructField("member_type", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("engagement_msec_total", T.LongType()),
    T.StructField("css_label", T.StringType()),
])
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)
