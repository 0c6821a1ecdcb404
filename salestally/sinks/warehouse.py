"""A warehouse table that is replaced all at once, safe to restart.

Each load writes the whole new table to a fresh folder and then appends
one commit record naming that folder to the table's log. Readers take the
folder of the latest commit, so they never see a partly written load: a
run stopped before its commit leaves an unreferenced folder behind, and
running it again writes and commits a new one. Every step is an ordinary
Spark write, so the table can live on any file system Spark writes to.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

_LOG = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("run_date", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("clock", T.StringType()),
])


class WarehouseTable:
    """The versioned table at ``root``.

    With ``schema``, versions are read with it instead of inferring it from
    the files on every read.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.schema = schema
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"
        self._head: Row | None = None

    def commits(self) -> DataFrame | None:
        """The commit log, one row per committed version; None before the first commit."""
        try:
            return self.spark.read.schema(_LOG).json(self.log_path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def latest(self) -> Row | None:
        """The latest commit, or None for a table never committed.

        The log is read once; later commits through this object keep the
        answer current (one writer per table at a time).
        """
        if self._head is None:
            log = self.commits()
            rows = [] if log is None else log.orderBy(F.col("version").desc()).limit(1).collect()
            self._head = rows[0] if rows else None
        return self._head

    def committed_run_dates(self, *kinds: str) -> set[str]:
        """Run dates that have a commit, of one of ``kinds`` if given (one small row per load)."""
        log = self.commits()
        if log is None:
            return set()
        if kinds:
            log = log.where(F.col("kind").isin(*kinds))
        return {r.run_date for r in log.select("run_date").distinct().collect() if r.run_date}

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """The table as of its latest commit, with ``schema`` in place of the table's own if given."""
        head = self.latest()
        if head is None:
            raise ValueError(f"warehouse table at {self.root} has no commit")
        schema = schema or self.schema
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(head.path)

    def has_batch(self, batch_id: int) -> bool:
        """Whether a stream's batch is committed.

        Batches come in order, so the latest commit tells; the log isn't read again.
        """
        head = self.latest()
        return head is not None and head.batch_id is not None and head.batch_id >= batch_id

    def _append_log(self, version: int, path: str, run_date: str | None, kind: str,
                    batch_id: int | None = None, clock: str | None = None) -> None:
        values = (version, path, run_date, kind,
                  dt.datetime.now(dt.timezone.utc).isoformat(), batch_id, clock)
        # One row of literals: built in the JVM, without Python workers.
        row = self.spark.range(1).select(*[F.lit(v).cast(f.dataType).alias(f.name)
                                           for v, f in zip(values, _LOG.fields)])
        row.coalesce(1).write.mode("append").json(self.log_path)
        self._head = Row(**dict(zip(_LOG.fieldNames(), values)))

    def adopt(self, path: str, kind: str = "initial") -> int:
        """Start the table from an existing Parquet table, without copying it."""
        if self.latest() is not None:
            raise ValueError(f"warehouse table at {self.root} already has commits")
        self._append_log(0, path, None, kind)
        return 0

    def commit(self, df: DataFrame, run_date: str | None = None, kind: str = "load",
               batch_id: int | None = None, clock: str | None = None) -> int:
        """Write ``df`` as the next version, then publish it with one commit record."""
        return self.commit_parts({"": df}, run_date, kind, batch_id, clock)

    def commit_parts(self, parts: dict[str, DataFrame], run_date: str | None = None,
                     kind: str = "load", batch_id: int | None = None,
                     clock: str | None = None) -> int:
        """Write several tables as one version (one subfolder each), published together."""
        head = self.latest()
        version = 0 if head is None else head.version + 1
        path = f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        for name, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{path}/{name}" if name else path)
        self._append_log(version, path, run_date, kind, batch_id, clock)
        return version

    def read_part(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """One table of the latest version written by :meth:`commit_parts`; None before any."""
        head = self.latest()
        if head is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{head.path}/{name}")
