"""Streaming raw-layer ingest: arriving telemetry records are upserted into the
raw table per micro-batch.

The stream's progress (offsets and commits) lives in a checkpoint folder, so a
stopped query resumes after its last committed micro-batch.  The upsert of a
micro-batch folds its load batches in time order into the current table and is
idempotent, so a micro-batch replayed after a failure between the table write
and the commit changes nothing; the result is the same however the input is
split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..plans.telemetry import load_raw_layer, read_raw_layer
from ..sources.tables import TableStore


def start_raw_ingest(spark: SparkSession, source_dir: str, schema: StructType, store: TableStore,
                     table: str, header: list[str], checkpoint: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming upsert of record files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        if not batch.isEmpty():
            load_raw_layer(store, batch, table, header)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_table(store: TableStore, table: str) -> DataFrame:
    return read_raw_layer(store, table)
