"""Rebuild facts from every landed export and dump at once, load them, retire the files.

Unlike incremental ingestion, fills, audience selection and totals see all exports
together, so the result equals the fact build over the union of the landed events and
dumps however the input was cut into files. The load replaces each export's rows in the
catalog table, and only then are the loaded files moved to the archive; the returned facts
are read from the table, so they do not depend on the moved files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrail.plans import staged
from tabletrail.schemas import FACT_COLUMNS
from tabletrail.sources import catalog
from tabletrail.sources.dumps import orders_from_snapshots, read_typed_snapshots, sessions_from_snapshots
from tabletrail.sources.exports import parse_documents, read_documents, typed_events
from tabletrail.sources.files import join_path, move_files

EXPORT_PREFIX = "events_"


def landed_inputs(spark: SparkSession, landing_root: str, export_dir: str = "landing/ga"):
    """(events, orders, sessions, consumed file paths) of everything landed."""
    docs = read_documents(spark, landing_root, export_dir, recursive=False)
    docs = docs.filter(F.substring_index("path", "/", -1).startswith(EXPORT_PREFIX))
    events = typed_events(parse_documents(docs, only_valid=True))
    snapshots = read_typed_snapshots(spark, landing_root)
    files = docs.select("path").unionByName(snapshots.select("path")).distinct()
    return events, orders_from_snapshots(snapshots), sessions_from_snapshots(snapshots), files


def backfill_landed_exports(spark: SparkSession, landing_root: str, rules: DataFrame, stage_dir: str,
                            archive_root: str, namespace: str, table: str) -> DataFrame:
    """Facts of all landed exports, loaded per export and read back from the table."""
    events, orders, sessions, files = landed_inputs(spark, landing_root)
    facts = staged.staged_facts(events, orders, sessions, rules, stage_dir, carry=("export_id",))
    catalog.replace_partitions(facts, namespace, table, loaded=events.select("export_id"))
    exports = facts.select("export_id").distinct()
    loaded = spark.table(f"`{namespace}`.`{table}`").join(exports, "export_id", "left_semi")
    files.write.mode("errorifexists").parquet(join_path(stage_dir, "consumed"))
    consumed = spark.read.parquet(join_path(stage_dir, "consumed"))
    move_files(consumed, landing_root, archive_root).write.mode("errorifexists").parquet(join_path(stage_dir, "retired"))
    return loaded.select(*FACT_COLUMNS)
