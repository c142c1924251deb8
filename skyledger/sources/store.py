"""The warehouse: named Parquet tables under one root folder.

Tables that grow by loads (one folder per table):

    raw/snapshot_date=<d>/load=<id>/         archived state vectors
    quarantine/load=<id>/                    bad payload files
    ingest_log/load=<id>/                    every payload file handled, by name
    cycle_log/load=<id>/                     raw loads a refresh cycle has fully processed
    tracks/key_date=<d>/load=<id>/           trajectory points
    unkeyed_tracks/load=<id>/                trajectory rows without a time, set aside by a repair
    alert_feed/snapshot_date=<d>/load=<id>/  alerts of streamed rows

A retried load with the same id replaces its own files only (dynamic partition overwrite).

Tables that are rewritten (`curated`, `staged`, the marts and what they are made from) never
lose their old copy: each write goes to a folder of its own, `<table>/version=<id>/`, and counts from
the moment the small table of live versions, `_versions`, names it.  A version holds whole
tables or some dates of them.  `_versions` has two slots that are written in turn, so one of
them is complete at any time.  Readers see the old tables or the new ones, also while a
refresh runs and after one that failed.  Old versions are not deleted; `stale_versions`
lists them for whoever expires them.

Dates are UTC days from epoch seconds; the trajectory key date is taken from the key's own
time text, so an exact key match always lies in the same date partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger import schemas
from skyledger.functions import epoch_date
from skyledger.functions.columns import first_second
from skyledger.session import new_load_id

BASE_LOAD = "base"
# Parts of this size are sorted in memory; larger ones would go to disk and come back.
PART_ROWS = 250_000
SCAN_BYTES = "16m"
HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def key_time(track_id: Column) -> Column:
    """The number after the last '_' of a trajectory key; NULL if none."""
    return F.substring_index(track_id, "_", -1).try_cast("double")


def key_date(track_id: Column) -> Column:
    """UTC date of the time text after the last '_' of a trajectory key; NULL if none."""
    return epoch_date(key_time(track_id))


@dataclass(frozen=True)
class TableSpec:
    """How a table is stored.

    `loads`: grows by loads, otherwise rewritten.  `hidden`: further columns stored, NULL
    where a writer has none.  `flagged`: is_latest is worked out on reading, from the newest
    second of all curated rows, so that a newer second changes no stored row.  `key_second`, a
    column of the tables of trajectory keys, is always the whole second in the key.
    """

    schema: T.StructType
    date_column: str | None = None
    loads: bool = True
    hidden: tuple[tuple[str, T.DataType], ...] = ()
    flagged: bool = False

    def date_of(self, df: DataFrame) -> Column:
        if self.date_column in df.columns:
            return F.col(self.date_column)
        if self.date_column == "key_date":
            return key_date(F.col("track_id"))
        if "snapshot_time" in df.columns:
            return epoch_date(F.col("snapshot_time"))
        return epoch_date(F.unix_seconds(F.col("extracted_at")))

    def value(self, df: DataFrame, name: str, kind: T.DataType) -> Column:
        if name == "key_second":
            return F.floor(key_time(F.col("track_id"))).alias(name)
        return F.col(name) if name in df.columns else F.lit(None).cast(kind).alias(name)

    @property
    def partitions(self) -> list[str]:
        return ([self.date_column] if self.date_column else []) + (["load"] if self.loads else [])

    @property
    def data_fields(self) -> list[tuple[str, T.DataType]]:
        own = [(f.name, f.dataType) for f in self.schema if not (self.flagged and f.name == "is_latest")]
        return own + [(n, t) for n, t in self.hidden if n not in self.schema.fieldNames()]

    @property
    def stored_schema(self) -> T.StructType:
        extra = [(self.date_column, T.DateType())] if self.date_column else []
        extra += [("load", T.StringType())] if self.loads else []
        return schemas.with_fields(T.StructType(), self.data_fields + extra)


LINEAGE = (("received_at", T.TimestampType()), ("file_name", T.StringType()))
KEY_SECOND = (("key_second", T.LongType()),)

TABLES: dict[str, TableSpec] = {
    "raw": TableSpec(schemas.RAW, "snapshot_date"),
    "quarantine": TableSpec(schemas.QUARANTINE),
    "ingest_log": TableSpec(schemas.INGEST_LOG),
    "cycle_log": TableSpec(schemas.CYCLE_LOG),
    "tracks": TableSpec(schemas.TRACKS, "key_date", hidden=LINEAGE + KEY_SECOND),
    "unkeyed_tracks": TableSpec(schemas.TRACKS),
    "alert_feed": TableSpec(schemas.ALERT_FEED, "snapshot_date"),
    "curated": TableSpec(schemas.CURATED, "snapshot_date", loads=False),
    "staged": TableSpec(schemas.STAGED, "snapshot_date", loads=False, flagged=True),
    "latest": TableSpec(schemas.LATEST, loads=False),
    "flight_alerts": TableSpec(schemas.ALERTS, "snapshot_date", loads=False, hidden=(("time_position", T.LongType()),), flagged=True),
    "traffic_by_date": TableSpec(schemas.GROUND_COUNTS, "snapshot_date", loads=False),
    "buckets_by_date": TableSpec(schemas.BUCKET_SUMS, "snapshot_date", loads=False),
    "country_traffic": TableSpec(schemas.COUNTRY_TRAFFIC, loads=False),
    "altitude_buckets": TableSpec(schemas.ALTITUDE_BUCKETS, loads=False),
    "positions": TableSpec(schemas.POSITIONS, loads=False),
    "clean_tracks": TableSpec(schemas.FLIGHT_POINTS, "key_date", loads=False),
    "track_errors": TableSpec(schemas.FLIGHT_POINTS, "key_date", loads=False),
    "track_keys": TableSpec(schemas.TRACK_KEYS, "key_date", loads=False, hidden=KEY_SECOND),
}


def _missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def _folders(column: str, dates: set) -> str:
    """A path pattern for the partition folders of some dates."""
    return f"{column}={{{','.join(sorted(HIVE_NULL if d is None else d.isoformat() for d in dates))}}}"


class Warehouse:
    """Read and write the named tables under `root` (any Hadoop-compatible path).

    `bases` maps a table name to an existing DataFrame of that table's rows (an
    archive kept where it lies, in any layout).  Reads return the base rows as
    one load named 'base' followed by the rows this warehouse wrote; writes only
    ever go under `root`, so a base is never copied or changed.  Once such a table
    has been replaced as a whole, its base no longer counts.

    One process writes to a warehouse at a time.  An object sees the versions that were live
    when it first read them, and its own writes; `reload` makes it look again.
    """

    def __init__(self, spark: SparkSession, root: str, bases: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bases = dict(bases or {})
        self._versions: dict[str, dict[str, set | None]] | None = None
        self._sequence = 0
        self._waiting = False

    # ---- live versions -----------------------------------------------------------------

    def reload(self) -> None:
        """Forget which versions are live, so that the next read asks the storage."""
        self._versions = None

    def versions(self, name: str) -> dict[str, set | None]:
        """The live versions of a table with the dates each one holds (None: no dates)."""
        if self._versions is None:
            reader = self.spark.read.schema(schemas.VERSIONS).option("ignoreMissingFiles", "true")
            try:
                rows = reader.parquet(f"{self.root}/_versions").collect()
            except AnalysisException as err:
                if not _missing(err):
                    raise
                rows = []
            self._sequence = max((r.sequence for r in rows), default=0)
            self._versions = {}
            for r in rows:
                if r.sequence == self._sequence:
                    self._versions.setdefault(r.table_name, {})[r.version] = None if r.dates is None else set(r.dates)
        return self._versions.get(name, {})

    def _switch(self, name: str, versions: dict[str, set | None]) -> None:
        self.versions(name)
        self._versions[name] = versions
        if not self._waiting:
            self._store_versions()

    def _store_versions(self) -> None:
        self._sequence += 1
        rows = [
            (self._sequence, name, version, None if dates is None else sorted(dates, key=str))
            for name, versions in self._versions.items()
            for version, dates in versions.items()
        ]
        live = self.spark.createDataFrame(rows, schemas.VERSIONS).coalesce(1)
        live.write.mode("overwrite").parquet(f"{self.root}/_versions/slot={self._sequence % 2}")

    @contextmanager
    def together(self) -> Iterator[None]:
        """Let all tables rewritten inside go live at once at the end; after an error, none does."""
        if self._waiting:
            yield
            return
        self.versions("")
        self._waiting = True
        try:
            yield
            self._store_versions()
        except BaseException:
            self._versions = None
            raise
        finally:
            self._waiting = False

    def stale_versions(self, name: str) -> DataFrame:
        """Folders of versions that no longer hold any live date, for whoever expires old files."""
        live = list(self.versions(name))
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{self.root}/{name}")
        version = F.regexp_extract("path", "/version=([^/]+)/", 1)
        return files.select(version.alias("version")).distinct().filter(~F.col("version").isin(live))

    # ---- reading -------------------------------------------------------------------------

    def path(self, name: str) -> str:
        """The folder of a table; a table of loads that was replaced lies in one of its own."""
        replaced = next(iter(self.versions(name)), None) if TABLES[name].loads else None
        return f"{self.root}/{name}-{replaced}" if replaced else f"{self.root}/{name}"

    def _paths(self, name: str, dates: set | None) -> list[str]:
        """The folders to read, which name the wanted dates, so the listing does not grow with history."""
        spec, path = TABLES[name], self.path(name)
        if spec.loads:
            return [path if dates is None else f"{path}/{_folders(spec.date_column, dates)}"]
        found = []
        for version, held in self.versions(name).items():
            if held is None:
                found.append(f"{path}/version={version}")
            elif held if dates is None else held & dates:
                found.append(f"{path}/version={version}/{_folders(spec.date_column, held if dates is None else held & dates)}")
        return found

    def _stored(self, name: str, dates: set | None = None) -> DataFrame:
        spec = TABLES[name]
        paths = [] if dates is not None and not dates else self._paths(name, dates)
        reader = self.spark.read.schema(spec.stored_schema).option("basePath", self.path(name))
        try:
            if paths:
                return reader.parquet(*paths).select(*spec.stored_schema.fieldNames())
        except AnalysisException as err:
            if not _missing(err):
                raise
        return self.spark.createDataFrame([], spec.stored_schema)

    def read(self, name: str, columns: bool = False, dates: set | None = None, base: bool = True) -> DataFrame:
        """The rows of a table with their partition columns; an empty table if never written.

        With `dates`, only those date partitions are read (and listed).  With
        columns=True only the table's own columns are returned.  With base=False, rows
        kept in place are left out.
        """
        spec = TABLES[name]
        df = self._stored(name, dates)
        if base and self.has_base(name):
            rows = self.bases[name]
            if dates is not None and "snapshot_time" in rows.columns:
                rows = rows.filter(in_days(F.col("snapshot_time"), dates))
            rows = self._prepared(name, rows, BASE_LOAD)
            if dates is not None:
                rows = rows.filter(in_dates(spec.date_column, dates))
            df = rows.unionByName(df)
        elif dates is not None:
            df = df.filter(in_dates(spec.date_column, dates))
        if spec.flagged:
            df = df.withColumn("is_latest", F.coalesce(F.col("time_position") == self.newest_second(), F.lit(False)))
        return df.select(*spec.schema.fieldNames()) if columns else df

    def has_base(self, name: str) -> bool:
        return name in self.bases and not self.versions(name)

    def newest_second(self) -> Column:
        """The newest position second of all curated rows, as a scalar subquery."""
        return self._stored("latest").agg(F.max("time_position")).scalar()

    def load(self, name: str, load_id: str) -> DataFrame:
        """The rows one load wrote, read back from storage."""
        return self.read(name, base=False).filter(F.col("load") == F.lit(load_id)).select(*TABLES[name].schema.fieldNames())

    def exists(self, name: str) -> bool:
        """Whether a rewritten table has been written yet."""
        return bool(self.versions(name))

    def dates(self, name: str) -> set:
        """Distinct partition dates of a dated table (reads file footers only)."""
        col = TABLES[name].date_column
        return {r[0] for r in self.read(name).select(col).distinct().collect()}

    # ---- writing -------------------------------------------------------------------------

    def _prepared(self, name: str, df: DataFrame, load_id: str | None) -> DataFrame:
        spec = TABLES[name]
        fields = [spec.value(df, n, t) for n, t in spec.data_fields]
        out = df.select(*fields, *([spec.date_of(df).alias(spec.date_column)] if spec.date_column else []))
        if spec.loads:
            out = out.withColumn("load", F.lit(load_id))
        return out

    def _write(
        self, name: str, df: DataFrame, load_id: str | None, path: str, mode: str = "overwrite", dynamic: bool = False, gathered: bool = False
    ) -> None:
        """Write rows, those of one date close together, so that the number of files follows their size.

        Small additions are written as they are, and so are `gathered` rows, which lie together by
        date already: they come from a dated table row by row, or were divided by ranges of time.
        A writer sorts its rows by date, so stored rows are taken in small parts.
        """
        spec, rows = TABLES[name], self._prepared(name, df, load_id)
        if spec.date_column and mode == "overwrite" and not gathered:
            rows = rows.hint("rebalance", F.col(spec.date_column))
        writer = rows.write.mode(mode).option("partitionOverwriteMode", "dynamic" if dynamic else "static").option("compression", "zstd")
        with small_scans(self.spark):
            (writer.partitionBy(*spec.partitions) if spec.partitions else writer).parquet(path)

    def append(self, name: str, df: DataFrame, load_id: str, replace: bool = True, gathered: bool = False) -> None:
        """Write df as load `load_id` of a table of loads.

        With replace (the default), rerunning the same load id replaces that
        load's own files (dynamic partition overwrite), which makes a retried
        micro-batch or load safe.  Without it the files are simply added, which
        is cheaper and right when every load id is used once.
        """
        self._write(name, df, load_id, self.path(name), "overwrite" if replace else "append", dynamic=replace, gathered=gathered)

    def overwrite(self, name: str, df: DataFrame, load_id: str | None = None, gathered: bool = False) -> None:
        """Replace the whole table; in a table of loads, by one load.  Until the new copy is complete, the old one is read."""
        version = new_load_id()
        if TABLES[name].loads:
            self._write(name, df, load_id, f"{self.root}/{name}-{version}", gathered=gathered)
            self._switch(name, {version: None})
        else:
            self._switch(name, {version: self._new_version(name, df, version, gathered)})

    def replace_dates(self, name: str, df: DataFrame, dates: set, gathered: bool = False) -> None:
        """Replace `dates` of a rewritten table by the rows of df; the other dates stay as they are."""
        version = new_load_id()
        written = self._new_version(name, df, version, gathered)
        others = {v: held - dates for v, held in self.versions(name).items()}
        self._switch(name, {v: held for v, held in others.items() if held} | {version: written})

    def add_rows(self, name: str, df: DataFrame, load_id: str) -> None:
        """Add rows to a dated, rewritten table; a repeated load id replaces its own rows."""
        written = self._new_version(name, df, load_id)
        self._switch(name, self.versions(name) | {load_id: written})

    def _new_version(self, name: str, df: DataFrame, version: str, gathered: bool = False) -> set | None:
        """Write a version's files; returns the dates that it holds."""
        spec, path = TABLES[name], f"{self.root}/{name}/version={version}"
        self._write(name, df, None, path, gathered=gathered)
        if not spec.date_column:
            return None
        return {r[0] for r in self.spark.read.schema(spec.stored_schema).parquet(path).select(spec.date_column).distinct().collect()}

    def spool(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write df once as Parquet under the warehouse's spool folder and read it back.

        This cuts the lineage (a lost executor re-reads the files instead of
        recomputing the inputs) and lets several steps share one computation.
        A spool is named by its purpose and overwritten by the next job of the
        same purpose, so spools take bounded space (one writer per warehouse).
        """
        path = f"{self.root}/_spool/{purpose}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Let tasks read stored files in small parts meanwhile, however large the tables are."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    if before == SCAN_BYTES:  # another write has set it, and sets it back
        yield
        return
    spark.conf.set(name, SCAN_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def in_ranges(rows: DataFrame, *columns: str) -> DataFrame:
    """Divide rows by ranges of some columns into parts that a task can sort in memory; small tables go to all cores."""
    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionByRange(1 + max(count // PART_ROWS, min(count * 10 // PART_ROWS, cores)), *columns)


def in_dates(column: str, dates: set) -> Column:
    """A partition filter for a set of dates that may include NULL."""
    known = sorted(d for d in dates if d is not None)
    cond = F.col(column).isin(known) if known else F.lit(False)
    if None in dates:
        cond = cond | F.col(column).isNull()
    return cond


def in_days(seconds: Column, dates: set) -> Column:
    """A plain range of epoch seconds that covers a set of dates, which a Parquet scan can skip row groups by."""
    known = [first_second(d) for d in dates if d is not None]
    cond = (seconds >= min(known)) & (seconds < max(known) + 86400) if known else F.lit(False)
    return cond | seconds.isNull() if None in dates else cond
