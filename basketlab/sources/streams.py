"""Streaming reads of an arriving table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketlab.schemas import RAW_SCHEMAS
from basketlab.sources.tables import table_path


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``<folder>/<name>.parquet`` as a file stream with the table's declared schema.

    An arriving table is a folder that receives new Parquet files; a table
    that is a single local file is streamed by filtering its folder on the
    file name.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
