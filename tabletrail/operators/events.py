"""Operators on raw analytics events: flattening, key discovery, de-duplication, checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrail.functions.params import event_time, param_arrays, param_int, param_slots, param_text, slots_int
from tabletrail.schemas import DECLARED_PARAM_KEYS, INT_PARAM_KEYS, PARAM_SLOTS, TEXT_PARAM_KEYS


def flatten_params(events: DataFrame, text_keys: Sequence[str] = TEXT_PARAM_KEYS,
                   int_keys: Sequence[str] = INT_PARAM_KEYS, params: str = "event_params") -> DataFrame:
    """Add one typed column per declared parameter key, keeping every row.

    The last entry of a repeated key counts. Text keys read ``string_value``; integer keys
    read ``int_value``, else ``string_value`` when it is an optional sign and digits.
    Also adds ``event_time``, the exact UTC timestamp of ``event_timestamp``.
    """
    k, s, i = param_arrays(params)
    keyed = events.select("*", k.alias("__pk"), s.alias("__ps"), i.alias("__pi"))
    arrays = (F.col("__pk"), F.col("__ps"), F.col("__pi"))
    cols = [event_time("event_timestamp").alias("event_time")]
    cols += [param_text(key, params, arrays).alias(key) for key in text_keys]
    # The slots of integer keys are looked up first and typed after. In one step, the generated code is
    # too long for the JVM to compile.
    slots = [param_slots(key, arrays).alias(f"__{key}") for key in int_keys]
    found = keyed.select("*", *cols, *slots).drop("__pk", "__ps", "__pi")
    return found.select("*", *[slots_int(f"__{key}").alias(key) for key in int_keys]).drop(*[f"__{key}" for key in int_keys])


def _entry_pairs(params: str = "event_params"):
    """Per row: every (key, slot) with a non-null slot, repeats included."""
    pairs = F.flatten(F.transform(F.col(params), lambda e: F.array(*[
        F.when(e["value"][s].isNotNull(), F.struct(e["key"].alias("key"), F.lit(s).alias("slot")))
        for s in PARAM_SLOTS])))
    return F.filter(pairs, lambda p: p.isNotNull())


def discover_param_keys(events: DataFrame, params: str = "event_params") -> DataFrame:
    """Every parameter key with each value slot it uses: events holding it and entries.

    Each row's distinct (key, slot) pairs and their multiplicities are computed inside the
    row, so the only shuffle is the final, partially aggregated group by (key, slot).
    """
    pairs = events.select(_entry_pairs(params).alias("pairs"))
    per_row = pairs.select(F.explode(F.array_distinct("pairs")).alias("p"), "pairs") \
        .select(F.col("p.key").alias("key"), F.col("p.slot").alias("slot"),
                F.size(F.filter("pairs", lambda x: x == F.col("p"))).alias("n"))
    return (per_row.groupBy("key", "slot")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("n").cast("bigint").alias("entries")))


def widen_params(events: DataFrame, found: DataFrame, params: str = "event_params") -> DataFrame:
    """One column per key and value slot in ``found`` (see ``discover_param_keys``), named ``key.slot``.

    The last entry of a repeated key counts. Of keys that differ only in case, the later ones get a
    number, as tables don't tell such names apart.
    """
    columns, names = [], {c.lower() for c in events.columns}
    keys = F.reverse(F.col(params)["key"])
    for key, slot in sorted((r["key"], r["slot"]) for r in found.select("key", "slot").collect() if r["key"] is not None):
        name, i = f"{key}.{slot}", 2
        while name.lower() in names:
            name, i = f"{key}.{slot}.{i}", i + 1
        names.add(name.lower())
        at = F.array_position("__keys", F.lit(key)).cast("int")
        columns.append(F.when(at > 0, F.element_at(F.col(f"__{slot}"), at)).alias(name))
    slots = [F.reverse(F.col(params)["value"][s]).alias(f"__{s}") for s in PARAM_SLOTS]
    kept = [c for c in events.columns if c != params]
    return events.select(*kept, keys.alias("__keys"), *slots).select(*kept, *columns)


def empty_param_columns(events: DataFrame, batch: DataFrame,
                        declared: Sequence[str] = DECLARED_PARAM_KEYS,
                        params: str = "event_params") -> DataFrame:
    """For each ``key.slot`` column of the fully flattened events (every key ever seen in
    ``events``, every slot), how many rows of ``batch`` hold a value there, and whether the
    column can be dropped for that batch. Declared keys are never dropped.
    """
    keys_seen = (events.select(F.explode(F.transform(F.col(params), lambda e: e["key"])).alias("key"))
                 .filter(F.col("key").isNotNull()).distinct())
    columns = keys_seen.select("key", F.explode(F.array(*[F.lit(s) for s in PARAM_SLOTS])).alias("slot"))
    last_entries = batch.select(F.explode(F.transform(
        F.array_distinct(F.transform(F.col(params), lambda e: e["key"])),
        lambda k: F.element_at(F.filter(F.col(params), lambda e: e["key"] == k), -1))).alias("e"))
    held = last_entries.select(
        F.col("e.key").alias("key"),
        F.explode(F.array(*[F.struct(F.lit(s).alias("slot"),
                                     F.col("e.value")[s].isNotNull().cast("int").alias("held"))
                            for s in PARAM_SLOTS])).alias("h")) \
        .groupBy("key", F.col("h.slot").alias("slot")).agg(F.sum("h.held").alias("non_null"))
    out = columns.join(held, ["key", "slot"], "left")
    non_null = F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint")
    return out.select(F.concat_ws(".", "key", "slot").alias("column"), non_null.alias("non_null"),
                      ((non_null == 0) & ~F.col("key").isin(list(declared))).alias("dropped"))


def event_digest(events: DataFrame, ignore: Sequence[str] = ("export_id", "event_seq")) -> Column:
    """32 bytes that tell an event from all others: a SHA-256 digest of every column but the export.

    Grouping by it finds the same copies as grouping by the columns, without moving parameter lists.
    """
    text = F.to_json(F.struct(*[c for c in events.columns if c not in ignore]),
                     {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.unhex(F.sha2(text, 256))


def dedup_events(events: DataFrame, ignore: Sequence[str] = ("export_id", "event_seq")) -> DataFrame:
    """One row per distinct event: rows equal in every column but the export are one event.

    Keeps all event columns, the smallest export id among the copies and the copy count.
    Copies are combined map-side before the shuffle, so a heavily repeated event does not
    concentrate in one task.
    """
    keys = [c for c in events.columns if c not in ignore]
    aggs = [F.count(F.lit(1)).alias("copies")]
    if "export_id" in events.columns:
        aggs.insert(0, F.min("export_id").alias("export_id"))
    return events.groupBy(*keys).agg(*aggs)


# Bounds of a believable event time, in epoch microseconds (2000-01-01 and 2100-01-01 UTC).
MIN_EVENT_MICROS = 946_684_800_000_000
MAX_EVENT_MICROS = 4_102_444_800_000_000


def quarantine_reason(params: str = "event_params"):
    """The first broken rule of a raw event, or null for a loadable row."""
    ts = F.col("event_timestamp")
    return (F.when(F.col("user_pseudo_id").isNull(), F.lit("null_visitor"))
            .when(param_text("page_location", params).isNull(), F.lit("no_location"))
            .when(param_int("ga_session_id", params).isNull(), F.lit("no_visit"))
            .when(ts.isNull() | (ts < MIN_EVENT_MICROS) | (ts > MAX_EVENT_MICROS), F.lit("bad_time")))


def tag_bad_events(events: DataFrame) -> DataFrame:
    """Adds ``reason``: why a row may not be loaded, or null."""
    return events.withColumn("reason", quarantine_reason())


def late_event_report(events: DataFrame) -> DataFrame:
    """Per export: rows, rows whose event day precedes the export's day, and the worst delay."""
    export_day = F.to_date(F.regexp_extract("export_id", r"(\d{8})", 1), "yyyyMMdd")
    event_day = F.to_date("event_date", "yyyyMMdd")
    late_days = F.datediff(export_day, event_day)
    is_late = event_day < export_day
    return (events.groupBy("export_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(is_late, True)).alias("late_rows"),
                 F.coalesce(F.max(F.when(is_late, late_days)), F.lit(0)).cast("int").alias("max_days_late")))


def rows_per_export(stages: dict[str, DataFrame]) -> DataFrame:
    """Rows of each export in every named table, 0 where it has none."""
    counts = None
    for name, rows in stages.items():
        one = rows.groupBy("export_id").agg(F.count(F.lit(1)).alias(name))
        counts = one if counts is None else counts.unionByName(one, allowMissingColumns=True)
    return counts.groupBy("export_id").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in stages])


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Events and distinct visitors per UTC hour and exact event name."""
    hour = F.date_trunc("hour", event_time("event_timestamp"))
    return (events.groupBy(hour.alias("hour"), "event_name")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_pseudo_id").alias("visitors")))
