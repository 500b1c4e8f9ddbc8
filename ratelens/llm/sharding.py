"""Random training shards by a two-pass external shuffle.

The first pass scatters records by seeded hashes into buckets that fit in
memory.  The second pass shuffles each bucket (Spark's ``shuffle`` is a
Fisher-Yates shuffle) and writes it to its shard.

A record's key and the number of shards alone decide the shard: every shard
draws a hash for the key and the largest wins.  A further shard therefore
takes records only into itself and leaves all others where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.session import new_run_dir
from ratelens.sources.tables import read_table

SHARDS = 24
BUCKET_BYTES = 32 << 20
SEED = 17


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """The shard (int, from 0) of a key among ``shards``."""
    draws = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(number)).alias("draw"), F.lit(number).alias("shard")) for number in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int = SHARDS,
    doc_id: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
    seed: int = SEED,
) -> None:
    """Write all rows of ``docs``, shuffled, to a new folder with one sub-folder per ``shard``.

    Two columns are added, replacing any of the same name: ``slot`` numbers
    the rows of a shard from 0 without gaps, in the order in which they are
    stored, and ``shard``.  Rows with equal ids share a shard; so do all rows
    without an id.  Null texts have no bytes.
    """
    keep = [c for c in docs.columns if c not in ("shard", "slot")]
    maps = {c for c, kind in docs.dtypes if kind.startswith("map")}  # rows with maps cannot be sorted, their entries can
    row = F.struct(*[F.map_entries(c).alias(c) if c in maps else F.col(c) for c in keep])
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 8)).first()[0] or 0
    buckets = total // (shards * bucket_bytes) + 1  # of each shard
    draw = F.pmod(F.xxhash64(F.lit(seed + 1), doc_id, text), F.lit(buckets))
    placed = docs.select(
        F.struct(F.xxhash64(doc_id, F.lit(seed)).alias("draw"), row.alias("row")).alias("record"),
        (shard_of(F.col(doc_id), shards, seed) * F.lit(buckets) + draw).cast("int").alias("bucket"),
    )
    shard = F.floor(F.col("bucket") / buckets).cast("int").alias("shard")
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy(shard).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("bucket", F.coalesce(before, F.lit(0)).alias("before"))
    # A task holds one bucket.  Sorting first makes its shuffle repeatable if the task has to run again.
    gathered = placed.repartitionById(shards * buckets, "bucket").groupBy("bucket").agg(F.collect_list("record").alias("records"))
    # The offsets are a number for every ``bucket_bytes`` of text.
    shuffled = gathered.join(F.broadcast(offsets), "bucket").select(
        shard, "before", F.posexplode(F.shuffle(F.array_sort("records"), seed)).alias("place", "record")
    )
    columns = [F.map_from_entries(f"record.row.{c}").alias(c) if c in maps else F.col(f"record.row.{c}") for c in keep]
    rows = shuffled.select(*columns, (F.col("before") + F.col("place")).alias("slot"), "shard")
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into shards and report from the files where each one lies."""
    path = new_run_dir(spark, "shards")
    write_shards(read_table(spark, folder, "documents"), path)
    text = F.coalesce("text", F.lit(""))
    return spark.read.parquet(path).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
