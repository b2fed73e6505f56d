"""Reading the landed statement tables and writing result tables.

Landed tables are parquet, one folder or file per table under a data root::

    <root>/statement_lines.parquet   one row per landed CSV data line
    <root>/statement_files.parquet   one row per delivered export
    <root>/accounts.parquet          one row per account
    <root>/category_rules.parquet    ordered keyword rules
    <root>/category_labels.parquet   categories chosen by people

Result tables are saved under a name of the session's catalog; saving one again
replaces what readers of that name see (:func:`save_table`).
"""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid
from dataclasses import dataclass
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "statement_lines", "statement_files", "accounts", "category_rules", "category_labels",
)

#: Has Spark remove a query's shuffle files when the query ends, not at some later
#: garbage collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class StatementTables:
    """Lazily read landed tables of one data root."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def lines(self) -> DataFrame:
        return self.table("statement_lines")

    @property
    def files(self) -> DataFrame:
        return self.table("statement_files")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def rules(self) -> DataFrame:
        return self.table("category_rules")

    @property
    def labels(self) -> DataFrame:
        return self.table("category_labels")


def load_tables(spark: SparkSession, root: str) -> StatementTables:
    return StatementTables(spark, root)


def new_run_id() -> str:
    """Time-ordered unique id: later runs sort after earlier ones."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def save_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Saves ``df`` as the table ``name`` of the session's catalog, in place of
    its earlier rows, and returns the table.

    Each save writes a new folder in the shared working folder and then points
    the catalog's view ``name`` at it. So readers of the name see every row
    once, whatever was saved before, and a save that dies half-way changes
    nothing. Earlier folders stay: this library deletes no data of other runs.
    """
    spark, path = df.sparkSession, scratch_folder(df.sparkSession, name)
    writer = df.write.format(fmt).options(**options)
    (writer.partitionBy(*partition_by) if partition_by else writer).save(path)
    written = spark.read.format(fmt).options(**options).schema(df.schema).load(path)
    if partition_by and written.isEmpty():  # without rows there is no partition, and so no file that has the columns
        df.limit(0).write.mode("append").format(fmt).options(**options).save(path)
    columns = ", ".join(f"CAST(`{c}` AS {kind}) AS `{c}`" for c, kind in df.dtypes)
    settings = ", ".join(f"'{k}' = '{v}'" for k, v in options.items())
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {fmt}.`{path}`" + (f" WITH ({settings})" if settings else ""))
    return spark.table(name)


def save_partitions(df: DataFrame, name: str, column: str, gathered: bool = False) -> DataFrame:
    """Saves ``df`` into the catalog's table ``name``, partitioned by the text
    column ``column``: the partitions that ``df`` has rows of are replaced or
    added, all others stay as they are. Returns the whole table, which is created
    if need be.

    New partitions are written to a new folder; then the catalog is told where
    they are. Values of ``column`` are read on the driver, so it must be one with
    few values, such as a month. ``gathered`` says that the rows of a value are
    in few tasks already.
    """
    spark, path = df.sparkSession, scratch_folder(df.sparkSession, name)
    (df if gathered else gathered_by(df, column)).write.partitionBy(column).parquet(path)
    columns = ", ".join(f"`{c}` {kind}" for c, kind in df.dtypes)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY ({column}) LOCATION '{path}'")
    held = {row.partition for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    values = [row[0] for row in spark.read.schema(df.schema).parquet(path).select(column).distinct().collect()]
    places = {value: f"PARTITION ({column} = '{value}')" for value in values}
    added = [f"{place} LOCATION '{path}/{column}={value}'" for value, place in places.items() if f"{column}={value}" not in held]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(added)}")
    for value, place in places.items():
        if f"{column}={value}" in held:
            spark.sql(f"ALTER TABLE {name} {place} SET LOCATION '{path}/{column}={value}'")
    return spark.table(name)


def gathered_by(df: DataFrame, column: str) -> DataFrame:
    """``df`` dealt for writing partitioned by ``column``: few files per value,
    and a value with many rows still over several tasks."""
    return df.hint("rebalance", column)


def read_if_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The parquet table at ``path``, or None if nothing has been written there
    yet. Any other failure to read it is an error."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


@cache
def _local_scratch() -> str:
    """One temporary folder for this process."""
    return tempfile.mkdtemp(prefix="passbook-")


def scratch_root(spark: SparkSession) -> str:
    """Shared working folder of this session: ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor can
    reach, and an unset folder is an error. Only a single-machine session
    (``local`` master), whose executors share the driver's disk, gets a new
    temporary folder when none is named. The session's settings stay as they
    are.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError(
                "set spark.checkpoint.dir (a shared folder) before running jobs that write tables")
        path = _local_scratch()
    return path.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the session's shared working folder."""
    return f"{scratch_root(spark)}/passbook/{name}/{new_run_id()}"


def drop_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system remove ``path``, which this run made, when the
    application ends."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)


def shared_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    For results that several later steps read: they are computed once, lineage
    ends at the written copy, and a lost executor costs no earlier work. The
    copy is removed when the application ends. What was shuffled to make it is
    removed at once, so that the steps after it do not need disk for both.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    drop_at_exit(spark, path)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
