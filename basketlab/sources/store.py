"""A folder of published tables with commit markers.

Writing a table goes to a new attempt folder ``<root>/<table>/attempt-<id>``.
Only after Spark has committed every file there is a one-line marker appended
to ``<root>/_commits``; readers resolve a table through its newest marker. So:

* a write stopped at any moment leaves an attempt folder that no marker names,
  and nobody reads it (half-written tables are never visible);
* the markers are the durable progress record: a restarted job skips every
  table that already has one;
* a new version of a table (a merge, a refreshed snapshot) is a new attempt
  and a new marker, which replaces the previous version whole.

Markers are tiny JSON files written by Spark's committer, which moves a
finished file into place with one rename; they hold the table's row count so
reports need not scan the table again. Nothing is ever deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKERS = "_commits"
MARKER_SCHEMA = "table STRING, path STRING, row_count BIGINT, committed_at DOUBLE, seq BIGINT"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- markers -------------------------------------------------------

    def _markers(self) -> DataFrame | None:
        path = f"{self.root}/{_MARKERS}"
        try:
            return self.spark.read.schema(MARKER_SCHEMA).json(path)
        except Exception as err:  # the folder does not exist before the first commit
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def committed(self) -> dict[str, tuple[str, int]]:
        """table -> (path, row_count) of its newest committed version.

        The marker table holds one row per commit, so it is small and bounded
        by the number of writes; it is the one thing collected to the driver.
        """
        markers = self._markers()
        if markers is None:
            return {}
        latest = {}
        for r in markers.orderBy("committed_at", "seq").collect():
            latest[r["table"]] = (r["path"], r["row_count"])
        return latest

    def has(self, table: str) -> bool:
        return table in self.committed()

    # -- reading and writing --------------------------------------------

    def path(self, table: str) -> str:
        return self.committed()[table][0]

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def row_count(self, table: str) -> int:
        return self.committed()[table][1]

    def write(self, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
        """Write ``df`` as a new version of ``table`` and commit it; returns its row count."""
        attempt = f"{self.root}/{table}/attempt-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(attempt)
        rows = self.spark.read.parquet(attempt).count()
        self._commit((table, attempt, rows))
        return rows

    def publish(self, other: "TableStore") -> None:
        """Make the current tables of ``other`` the current ones here, all at once and without copying them."""
        self._commit(*[(table, path, rows) for table, (path, rows) in other.committed().items()])

    def _commit(self, *tables: tuple[str, str, int]) -> None:
        now = (time.time(), time.monotonic_ns())
        marker = self.spark.createDataFrame([(*table, *now) for table in tables], MARKER_SCHEMA)
        marker.coalesce(1).write.mode("append").json(f"{self.root}/{_MARKERS}")
