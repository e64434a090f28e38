"""Reading input tables and writing layered tables.

Layered tables are Parquet folders below a root.  A full rebuild writes a new
run folder and then switches the table's pointer to it, so readers never see a
half-written table and a failed run leaves the published version in place.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from ..session import apply_settings, shuffles_released


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; selecting columns here lets the scan prune."""
    apply_settings(spark)
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_relation(spark: SparkSession, source: str, required: list[str] | None = None,
                  fmt: str | None = None, options: dict | None = None) -> DataFrame:
    """Read a catalog table, a SQL query (text starting with SELECT/WITH) or a path.

    ``required`` columns are matched case-insensitively and returned under the
    requested names; missing ones raise an error naming all of them.
    """
    text = source.strip()
    if text.lower().startswith(("select", "with")):
        df = spark.sql(text)
    elif fmt:
        df = spark.read.format(fmt).options(**(options or {})).load(source)
    else:
        df = spark.table(source)
    if not required:
        return df
    lookup = {c.lower(): c for c in df.columns}
    missing = [c for c in required if c.lower() not in lookup]
    if missing:
        raise ValueError(f"{source}: missing required columns {missing}")
    return df.select(*[F.col(f"`{lookup[c.lower()]}`").alias(c) for c in required])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def remove_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library wrote itself (stages, superseded runs)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one step, replacing an older one; an equal one stays as it is."""
    if read_text(spark, path) == text:
        return
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    files.rename(fs.makeQualified(tmp), fs.makeQualified(jpath), options)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def clustered(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Bring rows of one output partition together before a partitioned write, so that
    each folder gets few files.  Adaptive execution splits large partitions over tasks."""
    if not partition_by:
        return df
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


class TableStore:
    """Layered tables under one root: ``<root>/<layer>/<name>``.

    * ``overwrite`` rebuilds a table in full into a new run folder and switches
      the table's ``_CURRENT`` pointer to it (the previous run is removed).
    * ``stage`` writes a run-scoped copy without publishing it; ``publish``
      switches the pointer to a stage after it has been validated.
    * ``read`` follows the pointer.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def current_path(self, layer: str, name: str) -> str | None:
        pointer = read_text(self.spark, f"{self.table_dir(layer, name)}/_CURRENT")
        return pointer.strip() if pointer else None

    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the current version with its recorded schema (partition types included)."""
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"table {layer}.{name} has not been written")
        schema = read_text(self.spark, f"{self.table_dir(layer, name)}/_SCHEMA")
        reader = self.spark.read
        if schema:
            reader = reader.schema(StructType.fromJson(json.loads(schema)))
        return reader.parquet(path)

    def _record_schema(self, layer: str, name: str, df: DataFrame) -> None:
        write_text(self.spark, f"{self.table_dir(layer, name)}/_SCHEMA", df.schema.json())

    def stage(self, df: DataFrame, layer: str, name: str, run_id: str,
              partition_by: list[str] | None = None) -> str:
        path = f"{self.table_dir(layer, name)}/runs/{run_id}"
        writer = clustered(df, partition_by).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with shuffles_released(self.spark):
            writer.parquet(path)
        return path

    def publish(self, layer: str, name: str, path: str, keep_previous: bool = False) -> None:
        previous = self.current_path(layer, name)
        write_text(self.spark, f"{self.table_dir(layer, name)}/_CURRENT", path)
        if previous and previous != path and not keep_previous:
            remove_path(self.spark, previous)

    def replace_all(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> str:
        """Full refresh of an incrementally maintained table into a fresh folder."""
        self.roll_forward(layer, name)
        path = f"{self.table_dir(layer, name)}/data-{uuid.uuid4().hex}"
        writer = clustered(df, partition_by).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with shuffles_released(self.spark):
            writer.parquet(path)
        self._record_schema(layer, name, df)
        self.publish(layer, name, path)
        return path

    def overwrite(self, df: DataFrame, layer: str, name: str,
                  partition_by: list[str] | None = None) -> DataFrame:
        """Full rebuild; returns the table as read back from its new files."""
        path = self.stage(df, layer, name, uuid.uuid4().hex, partition_by)
        self._record_schema(layer, name, df)
        self.publish(layer, name, path)
        return self.read(layer, name).select(*df.columns)

    def merge_partitions(self, df: DataFrame, layer: str, name: str, partition_col: str) -> None:
        """Replace only the partitions present in ``df``; other partitions stay.

        The new partitions are first written to a pending folder marked ready, then
        swapped in with dynamic partition overwrite.  A run stopped between the two
        steps is completed by the next call (roll forward), so the table never
        keeps a half-applied change and the caller's source is never overwritten
        while it is being read.  A table that doesn't exist yet is written only once.
        """
        self.roll_forward(layer, name)
        if not self.exists(layer, name):
            self.replace_all(df, layer, name, [partition_col])
            return
        pending = f"{self.table_dir(layer, name)}/_pending/{uuid.uuid4().hex}"
        with shuffles_released(self.spark):
            clustered(df, [partition_col]).write.mode("overwrite").partitionBy(partition_col).parquet(pending)
        ready = json.dumps({"partition": partition_col, "schema": json.loads(df.schema.json())})
        write_text(self.spark, f"{pending}/_READY", ready)
        self._apply_pending(layer, name, pending, ready)

    def _apply_pending(self, layer: str, name: str, pending: str, ready: str) -> None:
        spec = json.loads(ready)
        partition_col = spec["partition"]
        schema = StructType.fromJson(spec["schema"])
        data = self.current_path(layer, name) or f"{self.table_dir(layer, name)}/data"
        staged = self.spark.read.schema(schema).parquet(pending).select(*schema.fieldNames())
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy(partition_col).parquet(data))
        write_text(self.spark, f"{self.table_dir(layer, name)}/_SCHEMA", schema.json())
        write_text(self.spark, f"{self.table_dir(layer, name)}/_CURRENT", data)
        remove_path(self.spark, pending)

    def roll_forward(self, layer: str, name: str) -> None:
        """Finish partition swaps left pending by a stopped run, oldest first."""
        fs, jpath = _fs(self.spark, f"{self.table_dir(layer, name)}/_pending")
        if not fs.exists(jpath):
            return
        entries = sorted(fs.listStatus(jpath), key=lambda st: st.getModificationTime())
        for st in entries:
            folder = st.getPath().toString()
            ready = read_text(self.spark, f"{folder}/_READY")
            if ready:
                self._apply_pending(layer, name, folder, ready)
            else:  # never finished writing: the change was not applied, drop it
                remove_path(self.spark, folder)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Append-only tables (ledgers, audit logs) live in one folder."""
        path = f"{self.table_dir(layer, name)}/data"
        df.write.mode("append").parquet(path)
        if self.current_path(layer, name) != path:
            write_text(self.spark, f"{self.table_dir(layer, name)}/_CURRENT", path)
        return self.spark.read.parquet(path)


def export_report(df: DataFrame, path: str) -> str:
    """Write a (small, aggregated) report as one CSV file with a header."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path
