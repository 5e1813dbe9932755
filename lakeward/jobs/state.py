"""Versioned catalog state without a transactional table format.

The first version of a state folder holds a copy of the state tables
(``catalog_tables``, ``table_tags``, ``table_properties``, ``manifest_docs``); every
version holds the rows that its run changed.  A version is read by merging the
latest change of each row into the copy, so a run writes in proportion to its
changes.  Once the changes since a copy outgrow half of it, or many versions have
passed, the next version begins with a new copy.

Every version lies in a folder of its own, and a small commit record is written
last.  Readers only follow commit records, so a run that dies half-way leaves a
folder nobody reads, and nothing is ever overwritten or deleted.  A record names
the snapshot applied, the clusters covered, the version that the run was planned
on, and the folders to merge, so replaying a snapshot that is already committed is
a no-op.  One writer per state folder is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lakeward.plans.apply import STATE_KEYS, merge_changes
from lakeward.sources.landed import TABLE_SCHEMAS, Landed

COMMIT_SCHEMA = (
    "snapshot_id bigint, label string, attempt string, committed_at timestamp, clusters array<string>, "
    "parent string, layers array<string>, copied_rows bigint, changed_rows bigint"
)

#: Versions that may build on one copy of the state tables.
VERSIONS_PER_COPY = 100

ANY = "any"


class StateStore:
    """Committed versions of the reconcile state under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        """Every commit record, with the columns of ``COMMIT_SCHEMA``."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.commits_path}/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def committed(self, snapshot_id: int, label: str, clusters: list[str] | None = None, parent: str | None = ANY) -> str | None:
        """The folder of a committed version, or None.

        With ``clusters``, only one made for just these; with ``parent``, only one
        planned on that version (None: on the landed tables).
        """
        c = self.commits().filter((F.col("snapshot_id") == snapshot_id) & (F.col("label") == label))
        if clusters is not None:
            c = c.filter(F.col("clusters") == F.lit(sorted(clusters)).cast("array<string>"))
        if parent != ANY:
            c = c.filter(F.col("parent").eqNullSafe(F.lit(parent)))
        row = c.orderBy(F.col("committed_at").desc()).select("attempt").first()
        return row[0] if row else None

    def latest(self, label: str | None = None) -> tuple[int, str] | None:
        """(snapshot_id, folder) of the most recently committed version that carries state."""
        c = self.commits().filter(F.col("layers").isNotNull())
        if label is not None:
            c = c.filter(F.col("label") == label)
        row = c.orderBy(F.col("committed_at").desc()).first()
        return (row["snapshot_id"], row["attempt"]) if row else None

    def _record(self, version: str) -> Row:
        return self.commits().filter(F.col("attempt") == version).first()

    def write(self, snapshot_id: int, label: str, outputs: dict[str, DataFrame], clusters: list[str] | None = None,
              state: Landed | None = None, changes: dict[str, DataFrame] | None = None) -> str:
        """Write every output under a new folder, then commit it; returns the folder.

        ``changes`` holds the change log of each table of ``state`` that the run
        has changed.  Without ``state`` the version carries none.
        """
        attempt = f"{self.root}/{label}-{snapshot_id}-{uuid.uuid4().hex[:12]}"
        self._save({f"{attempt}/{name}": df for name, df in outputs.items()})
        layers = parent = copied = changed = None
        if state is not None:
            parent = state.version
            layers, copied, changed = self._write_state(attempt, state, changes or {})
        record = self.spark.createDataFrame(
            [(int(snapshot_id), label, attempt, dt.datetime.now(dt.timezone.utc),
              None if clusters is None else sorted(clusters), parent, layers, copied, changed)], COMMIT_SCHEMA
        )
        record.coalesce(1).write.mode("errorifexists").json(
            f"{self.commits_path}/{label}-{snapshot_id}-{uuid.uuid4().hex[:12]}"
        )
        return attempt

    def _write_state(self, attempt: str, state: Landed, changes: dict[str, DataFrame]) -> tuple[list[str], int, int]:
        before = self._record(state.version) if state.version else None
        if before is None or before["changed_rows"] > before["copied_rows"] / 2 or len(before["layers"]) >= VERSIONS_PER_COPY:
            self._save({f"{attempt}/copy/{name}": getattr(state, name) for name in STATE_KEYS})
            layers, copied, changed = [], self._rows(f"{attempt}/copy"), 0
        else:
            layers, copied, changed = list(before["layers"]), before["copied_rows"], before["changed_rows"]
        logs = {name: changes.get(name, getattr(state, name).limit(0).withColumn("deleted", F.lit(True))) for name in STATE_KEYS}
        self._save({f"{attempt}/changes/{name}": log.withColumn("run", F.lit(len(layers))) for name, log in logs.items()})
        return [*layers, attempt], copied, changed + self._rows(f"{attempt}/changes")

    def _save(self, tables: dict[str, DataFrame]) -> None:
        """Write several tables at once: each is a few small jobs, which run side by side."""
        with ThreadPoolExecutor(max_workers=4) as pool:
            for done in [pool.submit(df.write.mode("errorifexists").parquet, path) for path, df in tables.items()]:
                done.result()

    def _rows(self, folder: str) -> int:
        """Rows of all state tables below ``folder``, from the footers of their files."""
        tables = [self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}").select(F.lit(1)) for name in STATE_KEYS]
        return reduce(DataFrame.unionAll, tables).count()

    def _logs(self, versions: list[str], name: str) -> DataFrame:
        schema = f"{TABLE_SCHEMAS[name]}, deleted boolean, run int"
        return self.spark.read.schema(schema).parquet(*[f"{version}/changes/{name}" for version in versions])

    def change_log(self, versions: dict[str, int], name: str) -> DataFrame:
        """The changes of one state table in several versions, each with the ``snapshot_id`` given for its version."""
        parts = [self._logs([version], name).withColumn("snapshot_id", F.lit(snapshot).cast("bigint")) for version, snapshot in versions.items()]
        return reduce(DataFrame.unionByName, parts).drop("run")

    def read(self, attempt: str, name: str) -> DataFrame:
        """One output of a version, or one of its state tables as a whole."""
        if name not in STATE_KEYS:
            return self.spark.read.parquet(f"{attempt}/{name}")
        layers = self._record(attempt)["layers"]
        copy = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{layers[0]}/copy/{name}")
        log, key = self._logs(layers, name), STATE_KEYS[name]
        if len(layers) > 1:
            last = F.max_by(F.struct(*[c for c in log.columns if c not in key]), "run").alias("last")
            log = log.groupBy(*key).agg(last).select(*key, "last.*")
        return merge_changes(copy, log, key)

    def state_of(self, attempt: str, landed: Landed) -> Landed:
        """``landed`` with its catalog state replaced by a committed version."""
        return landed.replace(version=attempt, **{name: self.read(attempt, name) for name in STATE_KEYS})
