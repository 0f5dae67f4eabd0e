"""Named jobs over the site's tables.

Each job takes a session and the folder holding the tables (``web_events.parquet``,
``order_records.parquet``, ``dining_sessions.parquet``, ``click_rules.parquet``,
``inbox_files.parquet``, ``menu_events.parquet``, ``menu_titles.parquet``) and returns a DataFrame with
the job's columns. Jobs that need a saved stage or table write it when they are called.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrail.functions.clicks import load_click_rules
from tabletrail.functions.pages import page_uri
from tabletrail.functions.params import param_int, param_text
from tabletrail.operators import audience, clicks, engagement, events as event_ops, funnel, identity, orders
from tabletrail.operators import facts as facts_ops
from tabletrail.operators import active_visitors, associations, export_changes, gap_intervals, identities, menus, model, paths, segments, sharing, stats, visits
from tabletrail.operators.ordered import global_position, position_within
from tabletrail.plans import build, prepare, staged
from tabletrail.sources import catalog, column_json, csv_files
from tabletrail.session import new_run_dir, save_and_reload, shared_dir
from tabletrail.streaming.keyed import KeyedTable
from tabletrail.sources.tables import (input_fingerprint, read_click_rules, read_dining_sessions,
                                       read_order_records, read_table, read_web_events, size_shuffles, table_path)


# --- shared inputs -------------------------------------------------------------------

BUILD_TABLES = ("web_events", "order_records", "dining_sessions", "click_rules")


def build_dir(spark: SparkSession, data_dir: str) -> str:
    """The folder of saved build stages for these input tables and this build code.

    Its name is a fingerprint of the input files (paths, sizes, modification times) and of
    the library source, so jobs over unchanged inputs resume from the completed stages,
    as the analyses of a materialised fact table do, while any change starts a new build.
    Shuffles are sized by the events, also for jobs that read nothing but saved stages.
    """
    size_shuffles(spark, table_path(data_dir, "web_events"))
    return f"{shared_dir(spark)}/facts-build-{input_fingerprint(spark, data_dir, BUILD_TABLES)}"


def event_facts(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> DataFrame:
    """The labelled event fact table built from the folder's tables, stage by stage.

    Each stage is computed once and saved under ``stage_dir`` (the fingerprinted build
    folder by default) and read back by the next.
    """
    stage_dir = stage_dir or build_dir(spark, data_dir)
    return staged.staged_facts(read_web_events(spark, data_dir), read_order_records(spark, data_dir),
                               read_dining_sessions(spark, data_dir), read_click_rules(spark, data_dir),
                               stage_dir)


def build_stage(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A saved stage of the fact build (``flat``, ``enriched``, ``audience``), run first if need be."""
    stage_dir = build_dir(spark, data_dir)
    if staged.completed_stage(stage_dir, name) is None:
        staged.run_staged_build(read_web_events(spark, data_dir), read_order_records(spark, data_dir),
                                read_dining_sessions(spark, data_dir), read_click_rules(spark, data_dir), stage_dir, stop_after=name)
    return spark.read.parquet(staged.completed_stage(stage_dir, name))


def facts_by_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event facts with the export that each came in."""
    rules = load_click_rules(read_click_rules(spark, data_dir))
    facts = build.attach_stage(build_stage(spark, data_dir, "audience"), read_order_records(spark, data_dir),
                               read_dining_sessions(spark, data_dir), rules, carry=("export_id",))
    return save_and_reload(facts, "facts-by-export")


def prepared_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event facts cleaned for the behaviour analyses, saved next to the build stages."""
    stage_dir = build_dir(spark, data_dir)
    saved = staged.completed_stage(stage_dir, "prepared")
    if saved is not None:
        return spark.read.parquet(saved)
    return staged.staged_prepared(event_facts(spark, data_dir, stage_dir), stage_dir)


def _events_with(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Raw events plus chosen parameters, e.g. ``page_location=param_text``."""
    ev = read_web_events(spark, data_dir)
    return ev.select("*", *[fn(key).alias(key) for key, fn in params.items()])


# --- the fact build --------------------------------------------------------------------

ENRICH_OUTPUT = ("export_id", "event_time", "event_name", "user_pseudo_id", "login_id", "visit_login_page",
                 "page_location", "page_referrer", "uri", "ga_session_id", "ga_session_number",
                 "engagement_time_msec", "myCurrentOrderId", "filled_order_id", "device_category",
                 "Click_5", "Click_4", "Click_3", "Click_2", "Click_1")


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened diner-host events with login identity, login-page flag, page name and order."""
    return build_stage(spark, data_dir, "enriched").select(*ENRICH_OUTPUT)


def select_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mobile events of visitors who clicked with a known order or login outside store pages."""
    return build_stage(spark, data_dir, "audience").select("export_id", "event_timestamp", "event_name", "user_pseudo_id", "user_id",
                                                            "page_location")


def attach_orders_and_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience events with orders, sessions, labelled click paths and order totals."""
    audience_rows = build_stage(spark, data_dir, "audience")
    rules = load_click_rules(read_click_rules(spark, data_dir))
    return build.attach_stage(audience_rows, read_order_records(spark, data_dir),
                              read_dining_sessions(spark, data_dir), rules)


def build_event_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole transform into the labelled event fact table."""
    return event_facts(spark, data_dir)


def prepare_analysis_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of known members who scanned a QR code, with payment pages and login labels unified."""
    return prepared_facts(spark, data_dir)


# --- identity and selection steps ------------------------------------------------------

def stitch_login_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's login id, filled from the visitor's greatest login id when missing."""
    ev = _events_with(spark, data_dir, page_location=param_text).filter(F.col("user_pseudo_id").isNotNull())
    return identity.stitch_login_ids(ev).select("export_id", "event_timestamp", "user_pseudo_id", "user_id",
                                                "login_id")


def flag_login_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of visitors who ever landed on a login callback URL, flagged true."""
    ev = _events_with(spark, data_dir, page_location=param_text).filter(F.col("user_pseudo_id").isNotNull())
    return identity.flag_login_visitors(ev).select("export_id", "event_timestamp", "user_pseudo_id",
                                                   "visit_login_page")


def fill_visit_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit's current order id on every diner-host event."""
    ev = _events_with(spark, data_dir, page_location=param_text, ga_session_id=param_int,
                      myCurrentOrderId=param_int)
    diner = audience.filter_diner_hosts(ev).filter(F.col("user_pseudo_id").isNotNull())
    return identity.fill_visit_order_ids(diner).select(
        "export_id", "event_timestamp", "user_pseudo_id", "ga_session_id",
        F.col("myCurrentOrderId").alias("order_id"), "filled_order_id")


def extract_page_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct page URL with its page name and how many events carry it."""
    ev = _events_with(spark, data_dir, page_location=param_text)
    return (ev.filter(F.col("page_location").isNotNull()).groupBy("page_location")
            .agg(F.count(F.lit(1)).alias("events"))
            .select("page_location", page_uri("page_location").alias("uri"), "events"))


def filter_diner_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events on the diner-facing hosts."""
    ev = _events_with(spark, data_dir, page_location=param_text)
    return audience.filter_diner_hosts(ev).select("export_id", "event_timestamp", "event_name",
                                                  "user_pseudo_id", "page_location")


def keep_started_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events of visitors with a QR scan."""
    ev = read_web_events(spark, data_dir)
    return audience.keep_started_visitors(ev).select("export_id", "event_timestamp", "event_name",
                                                     "user_pseudo_id")


def order_session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row with session outcome and party size."""
    return facts_ops.order_session_outcomes(read_order_records(spark, data_dir),
                                            read_dining_sessions(spark, data_dir))


def order_engagement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: fact rows and total engagement."""
    return facts_ops.order_engagement_totals(event_facts(spark, data_dir))


# --- funnel ----------------------------------------------------------------------------

def funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors reaching each ordering step, and visitors ending at payment by outcome."""
    return funnel.funnel_report(prepared_facts(spark, data_dir))


def funnel_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion and drop-off between the funnel chart's steps."""
    return funnel.funnel_attrition(funnel.funnel_report(prepared_facts(spark, data_dir)))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors who go from scan to payment in order within two hours, overall and per store."""
    return funnel.ordered_funnel(prepared_facts(spark, data_dir))


def store_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per store over the last day, week and 28 days, from a table of daily summaries.

    The summaries of the days on the facts are replaced; all others, and all older facts, stay as they are.
    """
    summaries = active_visitors.visitor_summaries(prepared_facts(spark, data_dir))
    catalog.replace_partitions(summaries, FACTS_NAMESPACE, SUMMARIES_TABLE, "day")
    return active_visitors.store_active_visitors(catalog.read_partitions(spark, FACTS_NAMESPACE, SUMMARIES_TABLE, "day", summaries))


def transition_gap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engagement gap of each transition button with its 95% interval."""
    return gap_intervals.transition_gap_intervals(prepared_facts(spark, data_dir))


def last_step_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's final fact: its step and outcome."""
    return funnel.last_fact_per_visitor(prepared_facts(spark, data_dir))


# --- engagement and cohorts ------------------------------------------------------------

def engagement_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean engagement per UI label, for all facts and per session outcome."""
    return engagement.engagement_by_label(prepared_facts(spark, data_dir))


def top_engagement_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 labels with the highest mean engagement, overall and in failed sessions."""
    return engagement.top_engagement_labels(prepared_facts(spark, data_dir))


def scrolling_label_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of the horizontal menu-scroll label, overall and in failed sessions."""
    return engagement.label_rank(engagement.top_engagement_labels(prepared_facts(spark, data_dir)))


def transition_engagement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed versus successful mean engagement per transition button."""
    return engagement.transition_engagement_gaps(prepared_facts(spark, data_dir))


def largest_transition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transition button with the largest failed-versus-success gap."""
    return engagement.largest_transition_gap(engagement.transition_engagement_gaps(prepared_facts(spark, data_dir)))


def transition_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and visitors per transition button and outcome."""
    return engagement.transition_click_counts(prepared_facts(spark, data_dir))


def visitors_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors per session outcome, largest first."""
    return engagement.visitors_by_outcome(prepared_facts(spark, data_dir))


def recurring_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers seen under more than one browser id."""
    return engagement.recurring_customers(prepared_facts(spark, data_dir))


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct UI labels (null included) with their fact counts."""
    return engagement.distinct_values(prepared_facts(spark, data_dir), "css_label")


def sample_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of up to 3,000 transition clicks per session outcome."""
    return stats.sample_cohorts(prepared_facts(spark, data_dir))


def transition_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """t-test of sampled transition-click engagement, failed versus successful sessions."""
    return stats.transition_ttest(prepared_facts(spark, data_dir))


def label_ttests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed-versus-success t-test of engagement for every UI label."""
    return stats.label_ttests(prepared_facts(spark, data_dir))


def engagement_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean engagement per outcome with a 95% confidence interval."""
    return stats.engagement_mean_intervals(prepared_facts(spark, data_dir))


def profile_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the prepared facts."""
    return stats.profile_columns(prepared_facts(spark, data_dir))


def column_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each pair of fact columns is associated."""
    return associations.column_associations(prepared_facts(spark, data_dir))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of engagement per label."""
    return stats.approx_engagement_quantiles(prepared_facts(spark, data_dir))


def approx_funnel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per funnel step."""
    return funnel.approx_funnel_reach(prepared_facts(spark, data_dir))


# --- visitors and visits ---------------------------------------------------------------

def failed_visit_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-page counts and shares per session outcome."""
    return visits.exit_pages(funnel.last_fact_per_visitor(prepared_facts(spark, data_dir)))


def number_visitor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw event's position within its visitor's time-ordered events."""
    ev = read_web_events(spark, data_dir).filter(F.col("user_pseudo_id").isNotNull())
    numbered = position_within(ev, ["user_pseudo_id"], "event_timestamp", "event_seq", "position")
    return numbered.select("user_pseudo_id", "event_timestamp", "event_name", "export_id", "position")


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of moves between consecutive different pages within visitors."""
    return visits.page_transitions(prepared_facts(spark, data_dir))


def time_to_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from a visitor's first QR scan to their first payment page."""
    return visits.time_to_payment(prepared_facts(spark, data_dir))


def new_vs_returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement and outcomes of first-visit versus returning visitors."""
    return visits.new_vs_returning_visitors(prepared_facts(spark, data_dir))


def daily_store_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors per store, local day and main funnel step."""
    return visits.daily_store_funnel(prepared_facts(spark, data_dir))


def visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit of the de-duplicated raw events."""
    return visits.visit_summary(event_ops.dedup_events(visits.visit_events(read_web_events(spark, data_dir))))


def order_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: browsers, visits, events, engagement and the dining outcome."""
    v = visits.visit_summary(event_ops.dedup_events(visits.visit_events(read_web_events(spark, data_dir))))
    cur = orders.upsert_order_status(read_order_records(spark, data_dir), read_dining_sessions(spark, data_dir))
    return visits.order_journey(v, cur)


def session_duration_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from first QR scan to last event of the dining sessions, per outcome and store."""
    return visits.session_durations(build_stage(spark, data_dir, "enriched"), current_orders(spark, data_dir))


def frequent_failure_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page paths that many failed dining sessions contain, and how much commoner they are there."""
    return paths.frequent_failure_paths(paths.journey_steps(build_stage(spark, data_dir, "enriched"), current_orders(spark, data_dir)))


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in five segments of similar ordering behaviour."""
    measures = segments.customer_measures(current_orders(spark, data_dir), order_journey(spark, data_dir))
    return segments.segment_customers(save_and_reload(measures, "customers"))


# --- orders ----------------------------------------------------------------------------

def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per order, worked out from all dumps."""
    return orders.upsert_order_status(read_order_records(spark, data_dir), read_dining_sessions(spark, data_dir))


def upsert_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per order, in a table into which the dumps are merged one after the other.

    The table belongs to these input files. Dumps that it has are passed over when the job runs again.
    """
    rows = orders.order_state_rows(read_order_records(spark, data_dir), read_dining_sessions(spark, data_dir))
    dump = F.coalesce("order_snapshot", "session_snapshot")
    table = KeyedTable(spark, f"{build_dir(spark, data_dir)}-orders", ["order_id"])
    for (day,) in rows.select(dump).distinct().orderBy(dump).collect():
        table.merge(rows.filter(dump.eqNullSafe(F.lit(day))), f"dump {day}", orders.latest_order_state)
    return orders.current_order_state(table.read(orders.ORDER_STATE_SCHEMA))


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that diners saw paid but the records don't, or the reverse."""
    return orders.reconcile_payments(build_stage(spark, data_dir, "enriched"), read_order_records(spark, data_dir), current_orders(spark, data_dir))


def order_status_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event of a known order with the status that the order had then."""
    return orders.order_status_at_event(build_stage(spark, data_dir, "enriched"), order_status_history(spark, data_dir))


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order and session dump rows stacked by column name."""
    return orders.union_snapshots(read_order_records(spark, data_dir), read_dining_sessions(spark, data_dir))


def store_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: orders, outcomes, success rate and mean party size."""
    return orders.store_outcome_summary(current_orders(spark, data_dir))


def login_method_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session success rate by sign-in method and member type."""
    return orders.login_method_conversion(current_orders(spark, data_dir))


def weekly_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer cohorts by first order week and their later ordering weeks."""
    return orders.weekly_customer_retention(read_order_records(spark, data_dir))


def orphan_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids in events that no order dump contains."""
    return orders.orphan_order_events(read_web_events(spark, data_dir), read_order_records(spark, data_dir))


# --- raw events ------------------------------------------------------------------------

def dedup_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of distinct events, each in its first export, told by some columns and its copy count."""
    distinct = save_and_reload(event_ops.dedup_events(read_web_events(spark, data_dir)), "distinct-events")
    return distinct.select(
        "event_timestamp", "event_name", "user_pseudo_id", "event_bundle_sequence_id", "export_id", "copies")


def compare_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in the events' fields and parameters from each export to the next."""
    return export_changes.compare_exports(read_table(spark, data_dir, "web_events"))


def discover_param_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parameter key and value slot in use, with event and entry counts."""
    return event_ops.discover_param_keys(read_web_events(spark, data_dir))


def flatten_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with one typed column per declared parameter key."""
    return event_ops.flatten_params(read_web_events(spark, data_dir)).select(
        "export_id", "event_timestamp", "event_time", "user_pseudo_id", "page_location", "page_referrer",
        "ga_session_id", "ga_session_number", "engagement_time_msec", "myCurrentOrderId",
        "Click_5", "Click_4", "Click_3", "Click_2", "Click_1")


def flatten_discovered_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events as a wide table, with a column for every parameter key and value slot in the data."""
    ev = read_web_events(spark, data_dir)
    return save_and_reload(event_ops.widen_params(ev, event_ops.discover_param_keys(ev)), "wide-events")


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which flattened parameter columns are empty in the first export, and may be dropped."""
    ev = read_web_events(spark, data_dir)
    first = ev.select(F.min("export_id")).scalar()
    return event_ops.empty_param_columns(ev, ev.filter(F.col("export_id") == first))


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write loadable events to one table and the others, with the first rule that each breaks, to a second.

    Running the job again replaces what it wrote for the same exports. Returns the rows of both tables.
    """
    tagged = event_ops.tag_bad_events(read_table(spark, data_dir, "web_events"))
    exports = tagged.select("export_id").distinct()
    tables = {CLEAN_EVENTS_TABLE: tagged.filter("reason is null").drop("reason"), BAD_EVENTS_TABLE: tagged.filter("reason is not null")}
    for name, rows in tables.items():
        catalog.replace_partitions(rows, FACTS_NAMESPACE, name, loaded=exports)
    clean, bad = (catalog.read_partitions(spark, FACTS_NAMESPACE, name, "export_id", exports) for name in tables)
    return clean.withColumn("reason", F.lit(None).cast("string")).unionByName(bad).select("export_id", "event_timestamp", "user_pseudo_id", "reason")


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily export: rows, late rows and the largest delay in days."""
    return event_ops.late_event_report(read_web_events(spark, data_dir))


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct visitors per UTC hour and event name."""
    return event_ops.hourly_event_counts(read_web_events(spark, data_dir))


# --- clicks ----------------------------------------------------------------------------

def label_click_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every historical click relabelled with the current rule table."""
    rules = load_click_rules(read_click_rules(spark, data_dir))
    return clicks.label_click_history(read_web_events(spark, data_dir), rules)


def unmatched_click_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click paths no rule names, most frequent first."""
    return clicks.unmatched_click_paths(label_click_history(spark, data_dir))


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks each rule names and clicks on which it holds."""
    rules_df = read_click_rules(spark, data_dir)
    return clicks.rule_hit_counts(read_web_events(spark, data_dir), load_click_rules(rules_df), rules_df)


def approx_top_click_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent raw click paths, estimated in one pass."""
    return clicks.approx_top_click_paths(clicks.click_paths(read_web_events(spark, data_dir)))


# --- menu items --------------------------------------------------------------------------

def _item_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return menus.item_events(read_table(spark, data_dir, "menu_events"), read_table(spark, data_dir, "menu_titles"),
                             load_click_rules(read_click_rules(spark, data_dir)))


def menu_item_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, adds and visitors per menu item, and its rank."""
    return menus.menu_item_views(_item_events(spark, data_dir), read_table(spark, data_dir, "menu_titles"))


def suggest_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each menu item, the five others most often added in the same visit."""
    return menus.suggest_items(_item_events(spark, data_dir))


# --- saved stages, sinks and checkpoints -------------------------------------------------

def resume_from_stage_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact build stopped after its first stages and resumed from their saved tables."""
    stage_dir = new_run_dir(spark, "facts-resume")
    inputs = (read_web_events(spark, data_dir), read_order_records(spark, data_dir),
              read_dining_sessions(spark, data_dir), read_click_rules(spark, data_dir))
    staged.run_staged_build(*inputs, stage_dir, stop_after="enriched")
    facts, _ = staged.run_staged_build(*inputs, stage_dir)
    return facts


FACTS_NAMESPACE = "tabletrail"
FACTS_TABLE = "event_facts"
DASHBOARD_TABLE = "store_days"
HISTORY_TABLE = "order_dumps"
SUMMARIES_TABLE = "visitor_summaries"
CLEAN_EVENTS_TABLE, BAD_EVENTS_TABLE = "clean_events", "bad_events"


def load_facts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export's facts loaded into the catalog table (creating it if missing); loading an
    export again replaces its rows. Returns the rows per loaded export."""
    facts = facts_by_export(spark, data_dir)
    catalog.replace_partitions(facts, FACTS_NAMESPACE, FACTS_TABLE, loaded=read_web_events(spark, data_dir))
    first = facts.select(F.min("export_id")).scalar()
    catalog.replace_partitions(facts.filter(F.col("export_id") == first), FACTS_NAMESPACE, FACTS_TABLE)
    return catalog.partition_counts(spark, FACTS_NAMESPACE, FACTS_TABLE, values=facts)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard table, refreshed from the stored facts: per day and store, how many diners leave
    before paying, how long they engage and how their sessions end. A rerun replaces each day's rows."""
    exports = read_web_events(spark, data_dir).select("export_id").distinct()
    catalog.replace_partitions(facts_by_export(spark, data_dir), FACTS_NAMESPACE, FACTS_TABLE, loaded=exports)
    stored = catalog.read_partitions(spark, FACTS_NAMESPACE, FACTS_TABLE, "export_id", exports)
    dashboard = save_and_reload(visits.store_day_dashboard(prepare.prepare_analysis_events(stored)), "dashboard")
    catalog.replace_partitions(dashboard, FACTS_NAMESPACE, DASHBOARD_TABLE, "day")
    return catalog.read_partitions(spark, FACTS_NAMESPACE, DASHBOARD_TABLE, "day", dashboard).select(*dashboard.columns)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each order had which status, from a history table to which every dump is
    added. A dump that is added again replaces itself."""
    dumps = read_order_records(spark, data_dir)
    catalog.replace_partitions(dumps, FACTS_NAMESPACE, HISTORY_TABLE, "snapshot_date")
    return orders.order_status_periods(catalog.read_partitions(spark, FACTS_NAMESPACE, HISTORY_TABLE, "snapshot_date", dumps))


def audit_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each export are left after every stage of the fact build."""
    audience_rows = build_stage(spark, data_dir, "audience")
    known = read_order_records(spark, data_dir).select(F.col("order_id").alias("filled_order_id")).distinct()
    facts = facts_by_export(spark, data_dir)
    stages = {
        "raw_rows": read_web_events(spark, data_dir), "diner_rows": build_stage(spark, data_dir, "enriched"),
        "audience_rows": audience_rows, "matched_rows": audience_rows.join(known, "filled_order_id", "left_semi"),
        "fact_rows": facts, "prepared_rows": prepare.prepare_analysis_events(facts),
    }
    return event_ops.rows_per_export(stages)


def export_prepared_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared facts written as a CSV folder and read back, numbered by visitor and time."""
    prepared = prepared_facts(spark, data_dir)
    out = new_run_dir(spark, "prepared-csv")
    order = [F.col("user_pseudo_id").asc_nulls_last(), F.col("event_time").asc(), F.col("event_seq").asc()]
    csv_files.write_csv(prepared, out, order)
    back = csv_files.read_csv(spark, out, prepared.schema)
    return global_position(back, order, "position")


def share_anonymous_facts(spark: SparkSession, data_dir: str, key: bytes | None = None, out: str | None = None) -> DataFrame:
    """The prepared facts written to ``out`` as Parquet files for outside analysts, without personal data.

    Files written with the same ``key`` have the same pseudonyms. By default the key is a new random one
    that nobody keeps, so these files can't be linked with others.
    """
    labels = {rule.label for rule in load_click_rules(read_click_rules(spark, data_dir))}
    shared = sharing.anonymous_facts(prepared_facts(spark, data_dir), labels, key or secrets.token_bytes(32))
    out = out or new_run_dir(spark, "shared-facts")
    shared.write.mode("errorifexists").parquet(out)
    return spark.read.schema(shared.schema).parquet(out)


def read_column_json_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event columns written as column-major JSON and read back typed."""
    rows = read_web_events(spark, data_dir).select(
        F.col("event_seq").alias("row_id"), "event_timestamp", "event_name", "user_pseudo_id", "user_id", "export_id")
    out = new_run_dir(spark, "column-json")
    column_json.write_column_json(rows, out)
    return column_json.read_column_json(spark, out, rows.schema)


# --- identities and prediction ---------------------------------------------------------

def link_visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser ids grouped into identity clusters through shared logins and customers."""
    return identities.link_visitor_identities(read_web_events(spark, data_dir), read_order_records(spark, data_dir),
                                              new_run_dir(spark, "identities"))


def failed_session_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order scored with the probability that its dining session failed."""
    journeys = order_journey(spark, data_dir)
    return model.failed_session_classifier(journeys, prepared_facts(spark, data_dir))
