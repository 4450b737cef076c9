"""Bronze, silver and gold tables on shared storage.

A :class:`Lakehouse` keeps every table as Parquet under ``root/<layer>/<name>``
and publishes new contents in two steps:

1. the new rows are written to a staging folder the lakehouse owns, and a
   small state record marks the staging copy as ``ready``;
2. the staging copy is published to the table (a full overwrite, or a dynamic
   overwrite of only the partitions it holds), and the state becomes ``done``.

A job stopped between the two steps is finished by :meth:`Lakehouse.recover`
before anything else reads the table, so a rerun never sees a half-written
table and never loads a batch twice. Reading and overwriting the same files in
one plan is impossible in Spark; staging also avoids that. There is one writer
per table; the publish step is not atomic against concurrent readers.

Two cases skip the staging copy: creating a table that does not exist yet (a
stopped creation leaves no ``_SUCCESS`` marker, so the table still counts as
absent and the next run creates it again), and rebuilding a derived table
whose new rows do not read the table itself (``staged=False``; a rerun
rebuilds it from its inputs).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold")


class Lakehouse:
    """Path-addressed Parquet tables grouped in layers, with staged publishing."""

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog_prefix = catalog_prefix
        # Tables known to have no unfinished publish, so their state need not be read again.
        self._settled: set[tuple[str, str]] = set()
        # Tables known to exist.
        self._existing: set[tuple[str, str]] = set()

    # -- layout ---------------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _staging(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/_staging/{name}/data"

    def _state_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/_staging/{name}/state"

    def scratch(self, name: str) -> str:
        """A folder for intermediate results owned by this lakehouse."""
        return f"{self.root}/_scratch/{name}"

    # -- namespaces -----------------------------------------------------------
    def create_namespaces(self) -> None:
        """Create the three layer namespaces in the session catalog if absent."""
        if self.catalog_prefix is None:
            return
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS `{self.catalog_prefix}{layer}` "
                f"LOCATION '{self.root}/{layer}'"
            )

    def _register(self, layer: str, name: str) -> None:
        if self.catalog_prefix is None:
            return
        # A view over the folder finds new partitions by itself, and moves to another root in one step.
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.catalog_prefix}{layer}`.`{name}` AS "
                       f"SELECT * FROM parquet.`{self.path(layer, name)}`")

    # -- state ----------------------------------------------------------------
    def _exists(self, path: str) -> bool:
        try:
            self.spark.read.format("text").load(path).schema
            return True
        except AnalysisException:
            return False

    def _get_state(self, layer: str, name: str) -> str | None:
        path = self._state_path(layer, name)
        if not self._exists(path):
            return None
        rows = self.spark.read.schema("state string").json(path).collect()
        return rows[0]["state"] if rows else None

    def _set_state(self, layer: str, name: str, state: str) -> None:
        (self.spark.createDataFrame([(state,)], "state string")
         .coalesce(1).write.mode("overwrite").json(self._state_path(layer, name)))
        if state == "done":
            self._existing.add((layer, name))

    def exists(self, layer: str, name: str) -> bool:
        """True once a table has been published at least once.

        The lakehouse's own state record decides; a ``_SUCCESS`` marker also
        counts, for tables written before state records were kept.
        """
        if (layer, name) in self._existing:
            return True
        self.recover(layer, name)
        state = self._get_state(layer, name)
        found = state == "done" or (state is None and self._exists(f"{self.path(layer, name)}/_SUCCESS"))
        if found:
            self._existing.add((layer, name))
        return found

    # -- reads ----------------------------------------------------------------
    def read(self, layer: str, name: str, schema: StructType | str | None = None) -> DataFrame:
        self.recover(layer, name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(layer, name))

    # -- writes ---------------------------------------------------------------
    def recover(self, layer: str, name: str) -> None:
        """Finish a publish that was stopped after its staging copy was complete."""
        if (layer, name) in self._settled:
            return
        if self._get_state(layer, name) == "ready":
            self._publish(layer, name)
            self._set_state(layer, name, "done")
        self._settled.add((layer, name))

    def _publish_plan(self, layer: str, name: str) -> tuple[list[str], bool]:
        path = f"{self._staging(layer, name)}_plan"
        if not self._exists(path):
            return [], False
        rows = self.spark.read.schema("col string, dynamic boolean").json(path).collect()
        return [r["col"] for r in rows if r["col"]], any(r["dynamic"] for r in rows)

    def _publish(self, layer: str, name: str) -> None:
        staged = self.spark.read.parquet(self._staging(layer, name))
        parts, dynamic = self._publish_plan(layer, name)
        writer = staged.write.mode("overwrite")
        if parts:
            writer = writer.partitionBy(*parts)
        if dynamic:
            # Only the partitions present in the staging copy are replaced.
            writer = writer.option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.option("partitionOverwriteMode", "static")
        writer.parquet(self.path(layer, name))
        self._register(layer, name)

    def _stage(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None, dynamic: bool) -> None:
        df.write.mode("overwrite").parquet(self._staging(layer, name))
        plan = [(c, dynamic) for c in (partition_by or [])] or [(None, dynamic)]
        (self.spark.createDataFrame(plan, "col string, dynamic boolean")
         .coalesce(1).write.mode("overwrite").json(f"{self._staging(layer, name)}_plan"))
        self._set_state(layer, name, "ready")

    def _write_direct(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None) -> None:
        # Until the write commits, the table counts as absent: a stopped write
        # is redone in full by the next run.
        self._set_state(layer, name, "writing")
        self._existing.discard((layer, name))
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, name))
        self._register(layer, name)
        self._set_state(layer, name, "done")
        self._existing.add((layer, name))

    def overwrite(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None,
                  staged: bool = True) -> None:
        """Replace the whole table with ``df``.

        ``staged=False`` writes straight to the table; use it only when ``df``
        does not read the table and can be rebuilt by rerunning the job.
        """
        if not self.exists(layer, name) or not staged:
            self._write_direct(df, layer, name, partition_by)
            return
        self._stage(df, layer, name, partition_by, dynamic=False)
        self._publish(layer, name)
        self._set_state(layer, name, "done")

    def replace_partitions(self, df: DataFrame, layer: str, name: str, partition_by: list[str]) -> None:
        """Replace only the partitions that ``df`` holds rows for."""
        self.recover(layer, name)
        self._stage(df, layer, name, partition_by, dynamic=True)
        self._publish(layer, name)
        self._set_state(layer, name, "done")

    def overwrite_keeping_columns(self, df: DataFrame, layer: str, name: str, staged: bool = True,
                                  partition_by: list[str] | None = None) -> None:
        """Full refresh of a derived table with additive schema change.

        Columns of the current table that the new rows lack are kept, as NULL,
        after the new columns. The table stays readable, and its columns known,
        until the new rows are complete.
        """
        if self.exists(layer, name):
            old_schema = self.read(layer, name).schema
            missing = [f for f in old_schema.fields if f.name not in df.columns]
            if missing:
                df = df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
        self.overwrite(df, layer, name, partition_by=partition_by, staged=staged)
