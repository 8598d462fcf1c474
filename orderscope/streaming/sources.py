"""Stream sources over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderscope.sources import sinks
from orderscope.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of its Parquet files, with the declared schema.

    A table stored as one file is read through its folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if sinks.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(data_dir)
