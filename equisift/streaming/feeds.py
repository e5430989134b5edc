"""Read input tables as Parquet file streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from equisift.sources.inputs import Inputs, Source
from equisift.sources.schemas import INPUT_SCHEMAS
from equisift.toolkit import files
from equisift.toolkit.scratch import new_scratch_path

_MIN_ROWS_PER_FILE = 50_000


def read_input_stream(
    spark: SparkSession, table: str, directory: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the input table's schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(directory)


def replay_as_stream(inputs: Inputs, table: str, n_batches: int = 3) -> DataFrame:
    """Replay a stored table's rows unchanged as a bounded stream, to rebuild a live table.

    A file source splits micro-batches only at file boundaries. A Parquet directory with enough
    files is streamed in place; any other input is first staged as suitably small scratch files.
    """
    spark = inputs.spark
    source = inputs.source(table)
    df = inputs.read(table)
    is_parquet = isinstance(source, Source) and source.format == "parquet"
    if is_parquet and (n_files := len(df.inputFiles())) >= n_batches:
        directory = source.path
    else:
        directory = new_scratch_path(spark, f"{table}-replay")
        n_files = _write_replay_files(df, directory, n_batches)

    files_per_batch = math.ceil(n_files / n_batches)
    if files_per_batch * (n_batches - 1) >= n_files:
        files_per_batch = max(files_per_batch - 1, 1)
    return read_input_stream(spark, table, directory, files_per_batch)


def _write_replay_files(df: DataFrame, directory: str, n_batches: int) -> int:
    """Write files sized to use all cores per batch, without a shuffle; return the file count."""
    spark = df.sparkSession
    rows_per_batch = math.ceil(df.count() / n_batches)
    rows_per_core = math.ceil(rows_per_batch / spark.sparkContext.defaultParallelism)
    rows_per_file = min(rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_FILE))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(directory)
    return sum(name.endswith(".parquet") for name in files.list_names(spark, directory))
