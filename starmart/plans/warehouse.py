"""Managed tables for the landing and star schema: create, drop, append, scan, preview.

Layout: Parquet, bucketed and sorted on the spec's storage key, so rows with equal keys
are stored together and joins between tables bucketed on the same key (facts, songs and
artists on artist_id) read matching buckets without a shuffle.

Every append is one load with a new id, stored as its own ``load_id`` partition. A ledger
table records the loads that were completed, and reads return only those. So a load counts
as a whole or not at all: what an interrupted one left behind is never read, and a restarted
run writes a new load beside it. ``load_id`` is bookkeeping; ``scan`` returns only the spec's
columns.

The ledger also knows the span of time in each load, so a scan of some days leaves out the
loads of all others. ``compact`` rewrites many loads as few, one for each slice of time, and
swaps them by one entry in the ledger: readers see the same rows before, during and after.

Generated ids come from ranges that are reserved before a load writes (``reserve_ids``), so
loads that run at the same time, from batch or stream, never share an id.

Tables live in one database whose folder is given by the caller (on a cluster, a shared
location such as the folder named by spark.checkpoint.dir).
"""

from __future__ import annotations

import datetime as dt
import math
import random
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.star import ID_WIDTH
from starmart.schemas import SPECS, TableSpec

LOAD_COLUMN = "load_id"
LEDGER = "etl_ledger"
LEDGER_COLUMNS = (
    f"run_id string, table_name string, {LOAD_COLUMN} string, committed_at timestamp_ntz, max_id bigint, dropped boolean, "
    "replaced boolean, from_time timestamp_ntz, to_time timestamp_ntz, untimed boolean"
)
ID_RANGES = "etl_id_ranges"
ID_RANGE_COLUMNS = "table_name string, first_id bigint, end_id bigint, owner string"


def new_load_id() -> str:
    return "load-" + uuid.uuid4().hex


def _ddl_type(t: T.DataType) -> str:
    return t.simpleString().upper()


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Warehouse:
    """One database of star-schema tables.

    ``buckets`` is the bucket count of every bucketed table. Tables joined on their bucket
    key must share it; choose it so one bucket of the largest table fits a task.
    """

    def __init__(self, spark: SparkSession, database: str, location: str, buckets: int = 8, specs: dict | None = None):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self.buckets = int(buckets)
        self.specs = dict(specs or SPECS)
        self._own_loads: set[str] = set()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.location}/{database}.db'")

    # ---- names and specs ----

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def spec(self, table: str) -> TableSpec:
        return self.specs[table]

    def set_layout(self, table: str, bucket_by: str | None, sort_by: str | None = None) -> None:
        """Store ``table`` grouped by another column (takes effect when it is next created)."""
        self.specs[table] = self.specs[table].with_layout(bucket_by, sort_by)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    # ---- DDL ----

    def create_table(self, table: str) -> None:
        """Create an empty table from its spec; nothing happens if it exists."""
        spec = self.spec(table)
        cols = ", ".join(f"`{c.name}` {_ddl_type(c.dtype)}" for c in spec.columns)
        layout = ""
        if spec.bucket_by:
            layout = f" CLUSTERED BY (`{spec.bucket_by}`) SORTED BY (`{spec.sort_by or spec.bucket_by}`) INTO {self.buckets} BUCKETS"
        # Overwriting a partition is how a load writes its own: the job then works in a folder of its
        # own, while appending jobs share one in the table's folder and remove each other's files.
        definition = (
            f"({cols}, `{LOAD_COLUMN}` STRING) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (`{LOAD_COLUMN}`){layout}"
        )
        if self.exists(table):
            return
        try:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} {definition}")
        except SparkRuntimeException as e:
            if e.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            # An earlier session left its files, but no metastore that tells of them.
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} {definition} LOCATION '{self.table_path(table)}'")
            self.spark.catalog.recoverPartitions(self.name(table))

    def drop_table(self, table: str) -> None:
        """Remove a table and its rows; nothing happens if it is absent."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def reset(self, tables: list[str]) -> None:
        """Drop the tables, then create them empty, and mark their recorded loads as dropped."""
        known = self._recorded().where(F.col("table_name").isin(tables)).select("table_name", LOAD_COLUMN).collect()
        self._enter({"table_name": r.table_name, LOAD_COLUMN: r[LOAD_COLUMN], "dropped": True} for r in known)
        for t in tables:
            self.drop_table(t)
        for t in tables:
            self.create_table(t)

    # ---- writes ----

    def write_load(self, table: str, df: DataFrame) -> str:
        """Write ``df`` (columns by name, in any order) as a new load and return its id.

        Readers do not see the load before ``record_commit``. Rows are rebalanced on the
        bucket key into as many partitions as the table has buckets, with the hash the
        buckets use, so a write task normally fills one bucket and writes one file.
        Adaptive execution splits the partition of a hot key (an artist with a large share
        of all plays) over several tasks, each adding a file to that bucket, so no single
        task writes a skewed bucket alone.
        """
        spec = self.spec(table)
        self.create_table(table)
        load_id = new_load_id()
        out = df.select(*[F.col(c.name).cast(c.dtype) for c in spec.columns], F.lit(load_id).alias(LOAD_COLUMN))
        if spec.bucket_by:
            out = out.hint("rebalance", self.buckets, spec.bucket_by)
        self._own_loads.add(load_id)
        out.write.insertInto(self.name(table), overwrite=True)
        return load_id

    def append(self, table: str, df: DataFrame, run_id: str | None = None, id_column: str | None = None) -> str:
        """Write ``df`` as a new load, record it, and return its id.

        ``id_column`` names a column of generated ids, whose largest value is recorded too.
        """
        load_id = self.write_load(table, df)
        self._enter([{"run_id": run_id, **self._measured(table, [load_id], id_column)[0]}])
        return load_id

    def loads(self, table: str, since: dt.datetime | None = None, until: dt.datetime | None = None) -> list[str]:
        """The ids of the loads that hold the rows of ``table``, or those from ``since`` to ``until``."""
        found = self._recorded().where((F.col("table_name") == table) & ~F.col("replaced"))
        if since is not None:
            found = found.where(F.col("to_time").isNull() & ~F.col("untimed") | (F.col("to_time") >= F.lit(since)))
        if until is not None:
            found = found.where(F.col("from_time").isNull() & ~F.col("untimed") | (F.col("from_time") <= F.lit(until)))
        return [r[0] for r in found.select(LOAD_COLUMN).collect()]

    # ---- generated ids ----

    def reserve_ids(self, table: str, width: int = ID_WIDTH) -> int:
        """The first of ``width`` ids that no other load uses, all above those stored.

        A claim is written first, then all claims are read. Of two writers that claim the same
        ids one at least sees the other's claim, and whoever does leaves its own unused and
        tries again further on. So no lock is needed, and an interrupted load only skips ids.
        """
        skip = 0
        while True:
            end = self._claims(table).agg(F.max("end_id")).collect()[0][0]
            stored = self.stored_max_id(table)
            first = max(end or 0, 0 if stored is None else stored + 1) + skip * width
            if self._claim(table, first, first + width):
                return first
            skip = random.randrange(16)

    def _claim(self, table: str, first: int, end: int) -> bool:
        """Claim a range of ids; whether it is free of other claims."""
        owner = uuid.uuid4().hex
        self._note(ID_RANGES, ID_RANGE_COLUMNS, [(table, first, end, owner)])
        others = self._claims(table).where(F.col("owner") != owner)
        return others.where((F.col("end_id") > first) & (F.col("first_id") < end)).isEmpty()

    def _claims(self, table: str) -> DataFrame:
        return self._noted(ID_RANGES, ID_RANGE_COLUMNS).where(F.col("table_name") == table)

    def _note(self, log: str, columns: str, rows: list[tuple]) -> None:
        """Add ``rows`` to a log of this warehouse all at once, as one file in a folder of its own."""
        self.spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{self.table_path(log)}/entry={uuid.uuid4().hex}x")

    def _noted(self, log: str, columns: str) -> DataFrame:
        """All rows that any session has added to a log by now."""
        try:
            return self.spark.read.schema(f"{columns}, entry string").parquet(self.table_path(log)).drop("entry")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], columns)

    # ---- maintenance ----

    def compact(self, table: str, slices: int = 8, rows_per_task: int = 5_000_000, id_column: str | None = None) -> int:
        """Rewrite the loads of ``table`` as few, and return how many were replaced.

        A table with a time column gets one load for each of ``slices`` spans of time with about
        equally many rows, and one for rows without a time. In each, rows lie in buckets by the
        bucket column. So a scan of some days reads few loads, and a filter on the bucket column
        one bucket of each. All rows stay as they are. Loads that others append meanwhile are
        left for the next time. The replaced files are not read any more, but stay for readers
        that have started (see ``remove_replaced``).
        """
        spec, old = self.spec(table), self.loads(table)
        rows = self._current(table).where(F.col(LOAD_COLUMN).isin(old)).select(*spec.names)
        n = rows.count() if len(old) > 1 else 0
        if not n:
            return 0
        place, new = F.lit(0), [new_load_id()]
        if spec.time:
            seconds = F.unix_seconds(F.col(spec.time).cast("timestamp"))
            shares = [i / slices for i in range(1, slices)]
            bounds = sorted(set(rows.agg(F.percentile_approx(seconds, shares)).collect()[0][0] or []))
            place = sum((F.when(seconds >= b, 1).otherwise(0) for b in bounds), F.lit(0))
            place = F.when(seconds.isNull(), len(bounds) + 1).otherwise(place)
            new = [new_load_id() for _ in range(len(bounds) + 2)]
        bucket = F.pmod(F.hash(spec.bucket_by), F.lit(self.buckets)) if spec.bucket_by else F.lit(0)
        # A hot key fills its bucket with rows that differ in other columns, by which it is cut further.
        order = ["_place", "_bucket", *(c for c in spec.names if c != spec.bucket_by)][:5]
        placed = rows.withColumns({"_place": place, "_bucket": bucket}).repartitionByRange(max(slices, math.ceil(n / rows_per_task)), *order)
        self._own_loads.update(new)
        placed.select(*spec.names, F.element_at(F.array(*map(F.lit, new)), F.col("_place") + 1).alias(LOAD_COLUMN)).write.insertInto(
            self.name(table), overwrite=True
        )
        replaced = [{"table_name": table, LOAD_COLUMN: load, "replaced": True} for load in old]
        self._enter([e for e in self._measured(table, new, id_column) if e["found"]] + replaced)
        return len(old)

    def erase(self, table: str, column: str, values: DataFrame, id_column: str | None = None) -> int:
        """Take the rows out whose ``column`` is among ``values`` (one column); return how many loads changed.

        Only loads that hold such rows are written anew, each without them, and all are swapped
        by one ledger entry. The other rows stay as they are, rows with a null among them.
        """
        spec, gone = self.spec(table), values.toDF("_gone").distinct()
        rows = self._visible(table, bucketed=False)
        same = F.col(column) == F.col("_gone")
        old = [r[0] for r in rows.join(gone, same, "left_semi").select(LOAD_COLUMN).distinct().collect()]
        if not old:
            return 0
        new = [new_load_id() for _ in old]
        place = F.array_position(F.array(*map(F.lit, old)), F.col(LOAD_COLUMN)).cast("int")
        kept = rows.where(F.col(LOAD_COLUMN).isin(old)).join(gone, same, "left_anti")
        kept = kept.select(*spec.names, F.element_at(F.array(*map(F.lit, new)), place).alias(LOAD_COLUMN))
        if spec.bucket_by:
            kept = kept.hint("rebalance", self.buckets, spec.bucket_by)
        self._own_loads.update(new)
        kept.write.insertInto(self.name(table), overwrite=True)
        replaced = [{"table_name": table, LOAD_COLUMN: load, "replaced": True} for load in old]
        self._enter([e for e in self._measured(table, new, id_column) if e["found"]] + replaced)
        return len(old)

    def replaced_loads(self, table: str) -> list[str]:
        """The loads whose rows a compaction or an erasure has written anew."""
        return [r[0] for r in self._recorded().where((F.col("table_name") == table) & F.col("replaced")).select(LOAD_COLUMN).collect()]

    def remove_replaced(self, table: str) -> list[str]:
        """Delete the replaced files that this object wrote itself; call it when no reader needs them.

        Returns the folders of the other replaced loads, to be cleared by whoever keeps them.
        """
        left = []
        for load in self.replaced_loads(table):
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.table_path(table)}/{LOAD_COLUMN}={load}")
            if load in self._own_loads:
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            else:
                left.append(folder.toString())
        return left

    # ---- reads ----

    def table_path(self, table: str) -> str:
        return f"{self.location}/{self.database}.db/{table}"

    def _current(self, table: str) -> DataFrame:
        """A table with the files that any session has written to it by now."""
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def scan(
        self, table: str, alias: str | None = None, bucketed: bool = True, since: dt.datetime | None = None, until: dt.datetime | None = None
    ) -> DataFrame:
        """The table's rows with the spec's columns; identifiers ignore case.

        A bucketed scan lets joins on the bucket key skip the shuffle, but reads each
        bucket in one task. When one key holds a large share of the rows (a hot artist),
        pass ``bucketed=False``: the same files are read as a plain Parquet dataset, the
        join shuffles, and adaptive execution can split the hot key over many tasks.

        With ``since`` or ``until`` only rows of that time are returned, both ends included,
        and only the loads that can hold some are read.
        """
        df = self._visible(table, bucketed, since, until).select(*self.spec(table).names)
        time = self.spec(table).time
        if since is not None:
            df = df.where(F.col(time) >= F.lit(since))
        if until is not None:
            df = df.where(F.col(time) <= F.lit(until))
        return df.alias(alias) if alias else df

    def scan_untimed(self, table: str) -> DataFrame:
        """The rows that have no time; only loads known to hold some are read."""
        loads = [r[0] for r in self._recorded().where((F.col("table_name") == table) & ~F.col("replaced") & F.col("untimed")).select(LOAD_COLUMN).collect()]
        found = F.col(LOAD_COLUMN).isin(loads) & F.col(self.spec(table).time).isNull() if loads else F.lit(False)
        return self._current(table).where(found).select(*self.spec(table).names)

    def _visible(self, table: str, bucketed: bool = True, since: dt.datetime | None = None, until: dt.datetime | None = None) -> DataFrame:
        """The rows of recorded loads. Files that an interrupted load left are not read."""
        loads = self.loads(table, since, until)
        if bucketed or not loads:
            df = self._current(table)
        else:
            df = self.spark.read.parquet(self.table_path(table))
        return df.where(F.col(LOAD_COLUMN).isin(loads) if loads else F.lit(False))

    def load_rows(self, table: str, load_id: str) -> DataFrame:
        """The rows of one load, with the spec's columns."""
        return self._current(table).where(F.col(LOAD_COLUMN) == load_id).select(*self.spec(table).names)

    def preview(self, table: str, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
        """Up to ``n`` stored rows; ordered (and so repeatable) when ``order_by`` is given."""
        df = self.scan(table)
        return (df.orderBy(*order_by) if order_by else df).limit(n)

    def row_count(self, table: str) -> int:
        return self._visible(table).count() if self.exists(table) else 0

    def max_value(self, table: str, column: str):
        if not self.exists(table):
            return None
        return self._visible(table).agg(F.max(column)).collect()[0][0]

    # ---- ledger of committed loads ----

    def _recorded(self) -> DataFrame:
        """One row per recorded load that was not dropped since. The ledger is only appended to."""
        facts = [F.max(c).alias(c) for c in ("run_id", "max_id", "from_time", "to_time")]
        flags = [F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("dropped", "replaced", "untimed")]
        return self._noted(LEDGER, LEDGER_COLUMNS).groupBy("table_name", LOAD_COLUMN).agg(*facts, *flags).where("not dropped")

    def _enter(self, entries: Iterable[dict]) -> None:
        """Add entries to the ledger, all at once."""
        names = [c.split()[0] for c in LEDGER_COLUMNS.split(", ")]
        rows = [tuple({"committed_at": _now(), **e}.get(c) for c in names) for e in entries]
        if rows:
            self._note(LEDGER, LEDGER_COLUMNS, rows)

    def _measured(self, table: str, loads: list[str], id_column: str | None) -> list[dict]:
        """An entry for each load: its largest id, its span of time, and whether rows were found."""
        time = self.spec(table).time
        figures = {"found": F.lit(True)}
        if id_column:
            figures["max_id"] = F.max(id_column)
        if time:
            figures |= {"from_time": F.min(time), "to_time": F.max(time), "untimed": F.max(F.col(time).isNull())}
        rows = self._current(table).where(F.col(LOAD_COLUMN).isin(loads)).groupBy(LOAD_COLUMN).agg(*(c.alias(n) for n, c in figures.items()))
        found = {r[LOAD_COLUMN]: r.asDict() for r in rows.collect()}
        return [{"table_name": table, LOAD_COLUMN: load, "found": False, **found.get(load, {})} for load in loads]

    def record_commit(self, run_id: str | None, table: str, load_id: str, max_id: int | None = None) -> None:
        """Make a load visible, with the largest generated id it holds, if any."""
        self._enter([{"run_id": run_id, "table_name": table, LOAD_COLUMN: load_id, "max_id": max_id}])

    def stored_max_id(self, table: str, column: str | None = None):
        """Largest generated id stored in ``table``, from the ledger of committed loads.

        The ledger holds one row per load, so this does not scan the table.
        """
        return self._recorded().where(F.col("table_name") == table).agg(F.max("max_id")).collect()[0][0]

    def committed(self, run_id: str) -> dict[str, str]:
        """The tables that run ``run_id`` has loaded, each with the id of its load."""
        rows = self._recorded().where(F.col("run_id") == run_id).select("table_name", LOAD_COLUMN).collect()
        return dict(map(tuple, rows))
