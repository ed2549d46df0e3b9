"""Streaming sources: a folder of landed bronze files, and the source table's Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsforge import schemas
from oddsforge.sources.bronze import qualified, text_body

BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"

# A stream ignores files this much older than the newest one. Copy tools may write 1970 as a
# file's time, so the age reaches back beyond that: no file is ever too old.
MAX_FILE_AGE = "36500d"


def bronze_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Landed files under ``root`` as a stream of ``bronze_key, modified_at, size_bytes, payload``.

    Each file is read once, whatever its name or modification time; the
    stream's checkpoint records which files were taken.  A micro-batch takes all
    new files, or as many as one of the two limits allows.  Landed files are
    small and every micro-batch has a cost of its own, so a backlog is better
    limited by bytes.
    """
    base = qualified(spark, root)
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
              .option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    files = reader.load(base)
    return files.select(
        F.substring(F.col("path"), len(base) + 2, 1 << 30).alias("bronze_key"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        text_body("content").alias("payload"),
    )


def table_files(spark: SparkSession, folder: str, name: str = "odds_snapshots",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of table ``name``, stored as ``{folder}/{name}.parquet``, as a stream.

    The table is one file or a folder of part files; new parts are picked up as they arrive.
    """
    # As a pattern, since a stream takes a plain path for a folder even if it is a file.
    return parquet_folder(spark, f"{folder}/{name}[.]parquet", name, max_files_per_trigger)


def parquet_folder(spark: SparkSession, folder: str, name: str = "odds_snapshots",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of every Parquet file arriving in ``folder``, with table ``name``'s schema."""
    reader = spark.readStream.schema(schemas.TABLES[name]).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
