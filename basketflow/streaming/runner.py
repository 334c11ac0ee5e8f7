"""Start streams with a checkpoint and run them to the end of the available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketflow.session import is_folder
from basketflow.sources.topics import ENVELOPE_COLUMNS, ENVELOPE_DDL


def topic_stream(spark: SparkSession, folder: str, name: str | None = None,
                 max_files: int | None = 1) -> DataFrame:
    """Stream record files (envelope schema), ``max_files`` per batch.

    ``name`` picks one table of the folder, which may be a file or a folder of
    part files, partitioned or not.
    """
    reader = spark.readStream.schema(ENVELOPE_DDL).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{folder}/{name}" if name else folder
    # A single file is named by a pattern, since a plain path has to be a folder.
    # A folder is not, since partition columns are only found below a plain path.
    return reader.load(path if name is None or is_folder(spark, path) else f"{folder}/{{{name}}}").select(*ENVELOPE_COLUMNS)


def run_stream(frame: DataFrame, checkpoint: str, sink: Callable | None = None,
               path: str | None = None, output_mode: str = "append",
               available_now: bool = True, partition_by: list[str] | None = None,
               name: str | None = None):
    """Run a streaming frame into a sink and wait until the available input is done.

    ``sink`` is a ``foreachBatch`` callback ``(batch_df, batch_id)``;
    otherwise rows go to a Parquet file sink at ``path``. The checkpoint
    holds offsets and state, so a restart resumes where the last run ended.
    Pass ``available_now=False`` for a continuously running job (returned
    unawaited).
    """
    writer = frame.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
