"""Drain newly arrived post files into the bronze table.

A file-source stream with ``availableNow`` processes every file that arrived
since the last run and stops. The checkpoint records which files were read
and the Parquet sink's log records which outputs were committed, so a
restart resumes after the last committed input and never repeats it. A run
with no new file commits nothing and is not an error.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakewright.sources.files import POST_SCHEMA

# By default a file a week older than the newest one is skipped. Copied files
# keep their old times, so a late file may have any age.
NO_AGE_LIMIT = "36500d"

BRONZE_POST_SCHEMA = POST_SCHEMA + ", source_file string"


def drain_inbox(spark: SparkSession, inbox: str, bronze: str, checkpoint: str,
                schema: str = BRONZE_POST_SCHEMA, max_files_per_trigger: int | None = None) -> int:
    """Append every new newline-delimited JSON record under ``inbox`` to the
    Parquet table ``bronze``; returns the number of micro-batches run."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true") \
        .option("maxFileAge", NO_AGE_LIMIT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.json(inbox)
    if "source_file" not in stream.columns:
        stream = stream.withColumn("source_file", F.col("_metadata.file_name"))
    query = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(bronze))
    query.awaitTermination()
    return len(query.recentProgress)
