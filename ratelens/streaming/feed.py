"""Streaming ingestion of crawl exports as they land, one whole file at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratelens.sources import feed
from ratelens.streaming import tables

OFFER_ROW_SCHEMA = (
    "feed_file string, line_no int, snapshot_id long, snapshot_date date, checkin_date date, days int, "
    "original_price long, discount_price long, discount_code int, available_rooms int, hotel_name string, hotel_stars int"
)
BAD_LINE_SCHEMA = "feed_file string, line_no int, line string"


def start_ingest_offer_feed_stream(
    spark: SparkSession, source_glob: str, root: str, output: str, quarantine: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load each landed export once: valid rows to ``output``, bad lines to ``quarantine``.

    The file source records processed files in the checkpoint, so after a
    restart no file is loaded twice or skipped; each batch commits its rows
    under its batch id.  Exports are small, so a batch takes every new one
    unless ``files_per_batch`` is given.
    """
    stream = spark.readStream.format("text").option("wholetext", "true")
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    files = stream.load(source_glob).select(F.col("_metadata.file_path").alias("feed_file"), "value")

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = feed.checked_lines(feed.lines_of_files(batch, root)).persist()
        tables.commit_version(feed.valid_rows(checked), output, batch_id)
        tables.commit_version(feed.bad_lines(checked), quarantine, batch_id)
        checked.unpersist()

    return files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


def loaded_offers(spark: SparkSession, output: str) -> DataFrame:
    return tables.all_versions(spark, output, OFFER_ROW_SCHEMA)


def quarantined_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    return tables.all_versions(spark, quarantine, BAD_LINE_SCHEMA)
