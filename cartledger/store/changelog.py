"""Tables that streams keep up to date, as Parquet folders written batch by batch.

A :class:`BatchLog` stores each batch once, in a folder of its own that counts from the
moment all its files are there. A :class:`ChangeLogTable` adds a catalog name: each batch
is a partition of a log table, and a view shows the newest row per key. After every
``fold_every`` batches these are folded into one.

Everything a table owns lies under ``{location}/gen-N``: its log, its stream checkpoint and
its quarantine. Replacing or resetting the table goes on in a new generation; earlier ones
are left for the storage retention policy.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"
FOLDER = re.compile(r"batches-(\d+)-(\d+)-\w+")


def _fs(spark: SparkSession, location: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether a file or folder exists on the cluster's file system."""
    fs, path = _fs(spark, location)
    return bool(fs.exists(path))


def folders_with(spark: SparkSession, location: str, marker: str) -> list[str]:
    """Names of the folders right under ``location`` that hold the file ``marker``."""
    fs, path = _fs(spark, f"{location}/*/{marker}")
    return [s.getPath().getParent().getName() for s in fs.globStatus(path) or []]


class BatchLog:
    """Rows kept by the batch that brought them.

    Batch ids rise. Writing a batch again changes nothing, so a stream can replay its last
    one. The folders are listed when the log is opened and remembered from then on.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path = spark, path
        self.schema = StructType([*schema.fields, StructField(BATCH, LongType())])
        self._folders: dict[int, str] | None = None

    @property
    def folders(self) -> dict[int, str]:
        """The folder of each batch, or of each run of folded batches by its last one."""
        if self._folders is None:
            spans = sorted((int(m[1]), -int(m[2]), m[0]) for m in map(
                FOLDER.fullmatch, folders_with(self.spark, self.path, "_SUCCESS")) if m)
            self._folders = {}
            for _, last, name in spans:
                if -last > self.last_batch:  # otherwise a longer run holds it
                    self._folders[-last] = f"{self.path}/{name}"
        return self._folders

    @property
    def last_batch(self) -> int:
        """The newest stored batch, -1 if there is none."""
        return max(self.folders, default=-1)

    def write(self, rows: DataFrame, first: int, last: int) -> str:
        """Store rows with their declared types as the batches from ``first`` to ``last``."""
        folder = f"{self.path}/batches-{first}-{last}-{uuid.uuid4().hex[:12]}"
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields[:-1]]
        rows.select(*columns, F.lit(last).cast("bigint").alias(BATCH)).write.parquet(folder)
        return folder

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Store a batch unless it is there already; whether it was new.

        The rows of a replayed batch are computed all the same: that is how a stream
        gets its state back to where it was.
        """
        if batch_id <= self.last_batch:
            rows.write.format("noop").mode("overwrite").save()
            return False
        self.folders[batch_id] = self.write(rows, batch_id, batch_id)
        return True

    def rows(self, batch_ids: list[int] | None = None) -> DataFrame:
        """The rows stored at this moment, of all batches or the given ones."""
        folders = [self.folders[b] for b in (self.folders if batch_ids is None else batch_ids)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


class ChangeLogTable:
    """A catalog table ``name`` over the newest row per key of a batch log.

    ``version`` names columns that order rows of the same key, the greatest winning; without
    them the later batch wins. ``view_columns`` maps columns to SQL expressions over the
    winning row ``r``. With ``fold_all`` a fold takes in earlier folds, which keeps one row
    per key; without it each row is written twice at most, however old the table gets.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, schema: StructType,
                 key: list[str], version: list[str] | None = None,
                 view_columns: dict[str, str] | None = None, fold_every: int = 500,
                 fold_all: bool = True):
        self.spark, self.name, self.location = spark, name, location.rstrip("/")
        self.schema, self.key, self.version = schema, key, version or [BATCH]
        self.values = [f.name for f in schema.fields if f.name not in key]
        self.view_columns = view_columns or {}
        self.fold_every, self.fold_all = fold_every, fold_all
        started = folders_with(spark, self.location, "_started")
        self._open(max((int(n.removeprefix("gen-")) for n in started), default=0))

    def _open(self, generation: int) -> None:
        self.home = f"{self.location}/gen-{generation}"
        self.checkpoint_dir, self.quarantine_dir = f"{self.home}/checkpoint", f"{self.home}/quarantine"
        versions = [StructField(v, LongType()) for v in self.version if v != BATCH]
        self.log = BatchLog(self.spark, f"{self.home}/log", StructType([*self.schema.fields, *versions]))
        # Tables that share a name keep separate logs.
        self.log_table = f"{self.name}_log_{hashlib.sha256(self.home.encode()).hexdigest()[:16]}"

    # ---- catalog ------------------------------------------------------------
    def create(self) -> "ChangeLogTable":
        """Register the table with the rows it has; creating it again changes nothing."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.log.schema.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.log_table} ({columns}) "
                       f"USING parquet PARTITIONED BY ({BATCH}) LOCATION '{self.log.path}'")
        self._register(self.log.folders)
        key, row, order = (", ".join(f"`{c}`" for c in cs) for cs in (self.key, self.values, self.version))
        outputs = ", ".join(f"{self.view_columns.get(c, f'r.`{c}`')} AS `{c}`" for c in self.values)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT {key}, {outputs} FROM ("
            f"SELECT {key}, max_by(struct({row}), struct({order})) AS r FROM {self.log_table} GROUP BY {key})")
        return self

    def _register(self, folders: dict[int, str]) -> None:
        if folders:
            parts = " ".join(f"PARTITION ({BATCH}={b}) LOCATION '{f}'" for b, f in folders.items())
            self.spark.sql(f"ALTER TABLE {self.log_table} ADD IF NOT EXISTS {parts}")

    # ---- writes -------------------------------------------------------------
    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Store the new rows of the keys a batch changed, then show them all at once."""
        if self.log.append(rows, batch_id):
            self._register({batch_id: self.log.folders[batch_id]})
            if len(self._unfolded()) >= self.fold_every:
                self.fold()

    def _unfolded(self) -> list[int]:
        single = [b for b, f in self.log.folders.items() if f"/batches-{b}-{b}-" in f]
        return sorted(self.log.folders if self.fold_all and single else single)

    def fold(self) -> None:
        """Fold batches into the newest of them, keeping the newest row per key.

        Readers see the same rows before, during and after. Old files stay where they are.
        """
        batches = self._unfolded()
        if len(batches) < 2:
            return
        versions = [v for v in self.version if v != BATCH]
        first = int(FOLDER.search(self.log.folders[batches[0]])[1])
        folder = self.log.write(self._newest(self.log.rows(batches), versions), first, batches[-1])
        self.spark.sql(f"ALTER TABLE {self.log_table} PARTITION ({BATCH}={batches[-1]}) "
                       f"SET LOCATION '{folder}'")
        older = ", ".join(f"PARTITION ({BATCH}={b})" for b in batches[:-1])
        self.spark.sql(f"ALTER TABLE {self.log_table} DROP IF EXISTS {older}")
        for batch in batches:
            del self.log.folders[batch]
        self.log.folders[batches[-1]] = folder

    def replace(self, rows: DataFrame | None) -> "ChangeLogTable":
        """Replace the whole contents, stream checkpoint included, by rows (or nothing).

        Readers keep the old rows until all new ones are stored.
        """
        fs, path = _fs(self.spark, f"{self.location}/gen-*")
        used = [int(s.getPath().getName().removeprefix("gen-")) for s in fs.globStatus(path) or []]
        before = self.home
        self._open(max(used, default=-1) + 1)
        try:
            if rows is not None:
                self.log.append(rows, 0)
            fs, marker = _fs(self.spark, f"{self.home}/_started")
            fs.create(marker).close()
        except Exception:
            self._open(int(before.rsplit("-", 1)[1]))
            raise
        return self.create()

    def reset(self) -> "ChangeLogTable":
        """Leave rows and stream checkpoint behind together and start anew, empty."""
        return self.replace(None)

    # ---- reads --------------------------------------------------------------
    def current(self) -> DataFrame:
        """The table by its catalog name: the newest row per key, as readers see it."""
        return self.spark.table(self.name)

    def _newest(self, rows: DataFrame, versions: list[str]) -> DataFrame:
        row = F.max_by(F.struct(*self.values, *versions), F.struct(*self.version)).alias("r")
        return rows.groupBy(*self.key).agg(row).select(*self.key, "r.*")

    def latest(self, only: DataFrame | None = None) -> DataFrame:
        """The newest row per key as stored at this moment, text whole.

        ``only`` has some of the key columns and restricts the keys to its rows.
        """
        rows = self.log.rows()
        return self._newest(rows if only is None else rows.join(only, only.columns, "left_semi"), [])
