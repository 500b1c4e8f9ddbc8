"""Streaming offer jobs: enrichment, per-hotel counts, cheapest cells, best offers,
price matrix, hotel groups and price drops.

Sources are folders where crawl snapshots land as parquet files with the
offers schema; late files count whatever their snapshot date, so no
watermark drops them.  Each job takes a checkpoint folder and resumes from
it after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratelens.operators import relational as rel
from ratelens.operators.reshape import matrix_vectors
from ratelens.plans.clustering import clusters_of
from ratelens.plans.offers import enrich
from ratelens.plans.profiles import matrix_from_aggregates
from ratelens.plans.trends import STAY, price_drops_of, stay_prices_of
from ratelens.schema import GROUP_KEYS, OFFERS_SCHEMA
from ratelens.streaming import tables


def offer_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Offers as they land in ``source``, oldest files first; a batch takes every new file unless ``files_per_batch`` is given."""
    stream = spark.readStream.schema(OFFERS_SCHEMA)
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(source)


def start_enrich_offers_stream(spark: SparkSession, source: str, output: str, checkpoint: str) -> StreamingQuery:
    """Append every landed offer, enriched, to a parquet table; the file sink is exactly-once."""
    return (
        enrich(offer_stream(spark, source)).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).outputMode("append").start(output)
    )


HOTEL_COUNTS_SCHEMA = "hotel_name string, offer_count long"
CELL_SCHEMA = "hotel_name string, checkin_date date, discount_code int, min_price long"
BEST_SCHEMA = (
    "snapshot_date date, checkin_date date, hotel_name string, day_diff int, week_day string, "
    "discount_code int, discount_diff long"
)


def _upserting(table: str, keys: list[str], schema: str, complete_only: bool = False):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = tables.latest_version(spark, table, schema)
        if complete_only:
            done = batch.where(F.col("discount_code").isNotNull())
            dropped = batch.where(F.col("discount_code").isNull())
            merged = tables.upsert(current, done, keys, drop=dropped)
        else:
            merged = tables.upsert(current, batch, keys)
        tables.commit_version(merged, table, batch_id)

    return write


def start_hotel_offer_counts_stream(spark: SparkSession, source: str, output: str, checkpoint: str) -> StreamingQuery:
    """Keep offer counts per hotel name current; changed hotels are upserted into the table."""
    counts = offer_stream(spark, source).groupBy("hotel_name").agg(F.count("hotel_name").alias("offer_count"))
    return (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(_upserting(output, ["hotel_name"], HOTEL_COUNTS_SCHEMA)).start()
    )


def start_cell_min_price_stream(spark: SparkSession, source: str, output: str, checkpoint: str) -> StreamingQuery:
    """Keep the lowest discount price per (hotel, check-in date, code) current."""
    keys = ["hotel_name", "checkin_date", "discount_code"]
    cells = rel.min_per_group(offer_stream(spark, source), keys, "discount_price", "min_price")
    return (
        cells.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(_upserting(output, keys, CELL_SCHEMA)).start()
    )


def start_best_offers_stream(spark: SparkSession, source: str, output: str, checkpoint: str) -> StreamingQuery:
    """Keep the best offer of every offer group current.

    The state holds one arg-max buffer per group.  A changed group whose
    winning row has no code is deleted from the table.
    """
    rows = enrich(offer_stream(spark, source)).where(F.col("discount_diff").isNotNull())
    for k in GROUP_KEYS:
        rows = rows.where(F.col(k).isNotNull())
    best = F.max(F.struct(
        F.col("discount_diff").alias("v"),
        F.col("discount_code").isNotNull().alias("has_code"),
        (-F.col("discount_code").cast("long")).alias("neg_code"),
    ))
    groups = rows.groupBy(*GROUP_KEYS).agg(best.alias("_best")).select(
        *GROUP_KEYS,
        F.datediff("checkin_date", "snapshot_date").alias("day_diff"),
        F.date_format("checkin_date", "EEEE").alias("week_day"),
        (-F.col("_best.neg_code")).cast("int").alias("discount_code"),
        F.col("_best.v").alias("discount_diff"),
    )
    return (
        groups.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(_upserting(output, list(GROUP_KEYS), BEST_SCHEMA, complete_only=True)).start()
    )


MATRIX_SCHEMA = "hotel_name string, combo string, value double"
DATE_COUNTS_SCHEMA = "checkin_date date, offer_count long"


def _running_aggregates(batch: DataFrame, batch_id: int, table: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Add a batch to the rows per hotel, the rows per check-in date and the cheapest price per cell of all batches."""
    s = batch.sparkSession
    cell = ["hotel_name", "checkin_date", "discount_code"]
    parts = [
        ("hotels", HOTEL_COUNTS_SCHEMA, ["hotel_name"], rel.count_by_key(batch, "hotel_name"), F.sum("offer_count").alias("offer_count")),
        ("dates", DATE_COUNTS_SCHEMA, ["checkin_date"], rel.count_by_key(batch, "checkin_date"), F.sum("offer_count").alias("offer_count")),
        ("cells", CELL_SCHEMA, cell, rel.min_per_group(batch, cell, "discount_price", "min_price"), F.min("min_price").alias("min_price")),
    ]
    out = []
    for name, schema, keys, new, merged in parts:
        path = f"{table}/_aggregates/{name}"
        if not tables.is_committed(s, path, batch_id):
            tables.commit_version(tables.latest_version(s, path, schema).unionByName(new).groupBy(*keys).agg(merged), path, batch_id)
        out.append(tables.latest_version(s, path, schema))
    return tuple(out)


def _start_from_aggregates(spark: SparkSession, source: str, output: str, checkpoint: str, result) -> StreamingQuery:
    """Rewrite ``output`` after every batch as ``result`` of the price-profile matrix of all rows so far.

    Top lists and the price range can change with any batch, so the matrix
    is rebuilt, but from small running aggregates, never from the raw rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if not tables.is_committed(batch.sparkSession, output, batch_id):
            matrix = matrix_from_aggregates(*_running_aggregates(batch, batch_id, output))
            tables.commit_version(result(matrix), output, batch_id)

    return (
        offer_stream(spark, source).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write).start()
    )


def start_price_profile_matrix_stream(spark: SparkSession, source: str, output: str, checkpoint: str) -> StreamingQuery:
    """Keep the price-profile matrix current."""
    return _start_from_aggregates(spark, source, output, checkpoint, lambda matrix: matrix)


CLUSTER_SCHEMA = "hotel_name string, cluster int"


def start_cluster_cut_stream(spark: SparkSession, source: str, output: str, checkpoint: str) -> StreamingQuery:
    """Keep the groups of busy hotels with similar price profiles current."""
    def groups(matrix: DataFrame) -> DataFrame:
        return clusters_of(matrix_vectors(matrix, "hotel_name", "combo"))[0].select("hotel_name", "cluster")

    return _start_from_aggregates(spark, source, output, checkpoint, groups)


PRICE_SCHEMA = "hotel_name string, checkin_date date, days int, snapshot_date date, price long"
DROP_SCHEMA = f"{PRICE_SCHEMA}, previous_low long"


def start_price_drops_stream(spark: SparkSession, source: str, output: str, checkpoint: str) -> StreamingQuery:
    """Keep the list of price drops current: a stay cheaper than on every earlier snapshot date.

    Each batch adds its lowest prices to a table of its own and works out anew
    the drops of the stays that it touches, since late rows can add, change or
    disprove a drop.
    """
    seen = f"{output}/_prices"

    def write(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if tables.is_committed(s, output, batch_id):
            return
        new = stay_prices_of(batch).persist()
        tables.commit_version(new, seen, batch_id)
        touched = new.select(*STAY).distinct()
        history = tables.all_versions(s, seen, PRICE_SCHEMA).join(touched, STAY, "left_semi")
        drops = price_drops_of(history.groupBy(*STAY, "snapshot_date").agg(F.min("price").alias("price")))
        current = tables.latest_version(s, output, DROP_SCHEMA)
        tables.commit_version(tables.upsert(current, drops, STAY, drop=touched), output, batch_id)
        new.unpersist()

    return (
        offer_stream(spark, source).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write).start()
    )


def read_snapshot(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Current content of a table kept by one of the upserting streams."""
    return tables.latest_version(spark, table, schema)
