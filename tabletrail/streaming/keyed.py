"""Tables with one row per key, into which batches are merged bucket by bucket.

The rows are spread over a fixed number of buckets by a hash of their key. A merge reads and writes
only the buckets that its batch has keys of, into a new folder, and then commits a manifest that names
the folder of every bucket. Readers take the newest manifest, so they see a merge as a whole or not
at all, and a merge that fails leaves the table as it was. The manifest also remembers which changes are
in the table: a stream that repeats its last batch after a restart, or a dump that arrives twice, adds
nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabletrail.sources.files import child_names, join_path, read_small_file, write_if_absent

#: Changes that the table remembers. A stream repeats only its last one.
REMEMBERED = 1000
_BUCKET = "__bucket"


class KeyedTable:
    """A keyed table in the folder ``root``, which is created with the first merge.

    ``buckets`` counts for a new table only. A merge takes as long as its buckets are large, so a table
    should have enough of them for some hundred MB each.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int = 16) -> None:
        self.spark, self.root, self.keys, self.buckets = spark, root, list(keys), buckets

    def _manifest(self) -> dict:
        versions = child_names(join_path(self.root, "manifests"))
        if not versions:
            return {"version": 0, "buckets": self.buckets, "changes": [], "folders": {}, "schema": None}
        return json.loads(read_small_file(join_path(self.root, f"manifests/{versions[-1]}")))

    def _rows(self, manifest: dict, buckets: Sequence[int]) -> DataFrame | None:
        folders = [manifest["folders"][str(b)] for b in buckets if str(b) in manifest["folders"]]
        if not folders:
            return None
        schema = T.StructType.fromJson(manifest["schema"])
        return self.spark.read.schema(schema).parquet(*[join_path(self.root, f) for f in folders])

    def read(self, schema: str | None = None) -> DataFrame | None:
        """All rows; before the first merge None, or an empty table of ``schema``."""
        manifest = self._manifest()
        rows = self._rows(manifest, range(manifest["buckets"]))
        return self.spark.createDataFrame([], schema) if rows is None and schema else rows

    def merge(self, batch: DataFrame, change: str, merged: Callable[[DataFrame], DataFrame]) -> bool:
        """Merge ``batch`` unless ``change`` is in the table already; True if it was merged.

        ``merged`` gets the stored rows of the touched buckets together with the batch's, which have the
        same columns, and returns one row per key.
        """
        manifest = self._manifest()
        if change in manifest["changes"]:
            return False
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(manifest["buckets"])).cast("int")
        # At most one row per bucket.
        touched = sorted(r[0] for r in batch.select(bucket.alias("b")).distinct().collect())
        version, folders = manifest["version"] + 1, dict(manifest["folders"])
        schema = manifest["schema"]
        if touched:
            stored = self._rows(manifest, touched)
            rows = merged(batch if stored is None else stored.unionByName(batch))
            schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema]).jsonValue()
            folder = f"rows/{version:010}-{uuid.uuid4().hex[:8]}"
            (rows.withColumn(_BUCKET, bucket).repartition(_BUCKET).write.partitionBy(_BUCKET)
             .mode("errorifexists").parquet(join_path(self.root, folder)))
            written = set(child_names(join_path(self.root, folder)))
            for b in touched:
                folders.pop(str(b), None)
                if f"{_BUCKET}={b}" in written:
                    folders[str(b)] = f"{folder}/{_BUCKET}={b}"
        following = {"version": version, "buckets": manifest["buckets"], "changes": [*manifest["changes"], change][-REMEMBERED:],
                     "folders": folders, "schema": schema}
        if not write_if_absent(self.root, f"manifests/{version:010}.json", json.dumps(following).encode()):
            raise RuntimeError(f"{self.root} was changed by another merge; nothing was merged")
        return True
