"""Hotel clustering by price profile: Ward merge tree, dendrogram layout and flat groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions import combo_key
from ratelens.operators import cluster
from ratelens.operators import relational as rel
from ratelens.operators.reshape import matrix_vectors
from ratelens.plans.profiles import cells_of, matrix_of, top_dates_of, top_hotels_of
from ratelens.schema import VALID_CODES
from ratelens.session import new_run_dir
from ratelens.sources.tables import offers, read_table


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hotel_profiles").select("hotel_name", F.col("profile").alias("vector"))


def ward_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Ward merge tree over the stored hotel price profiles."""
    linkage, _ = cluster.ward_linkage(_profiles(spark, folder))
    return linkage


def dendrogram_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Each profiled hotel's dendrogram position and first merge height."""
    linkage, leaves = cluster.ward_linkage(_profiles(spark, folder))
    return cluster.dendrogram_layout(linkage.checkpoint(eager=True), leaves)


def cluster_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar profiled hotels below 0.7 x the top merge height."""
    linkage, leaves = cluster.ward_linkage(_profiles(spark, folder))
    return cluster.cluster_cut(linkage.checkpoint(eager=True), leaves)


def clusters_of(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(hotel_name, cluster, leaf_position) and the merge tree for matrix rows."""
    linkage, leaves = cluster.ward_linkage(points)
    linkage = linkage.checkpoint(eager=True)
    layout = cluster.dendrogram_layout(linkage, leaves)
    cut = cluster.cluster_cut(linkage, leaves)
    out = cut.join(layout.select("hotel_name", F.col("position").alias("leaf_position")), "hotel_name")
    return out.select("hotel_name", "cluster", "leaf_position"), linkage


def _matrix_points(df: DataFrame, skip_first: bool) -> DataFrame:
    points = matrix_vectors(matrix_of(df), "hotel_name", "combo")
    if skip_first:
        first = points.agg(F.min("hotel_name")).scalar()
        points = points.where(F.col("hotel_name") != first)
    return points


def _clusters_job(spark: SparkSession, folder: str, skip_first: bool) -> DataFrame:
    assignments, linkage = clusters_of(_matrix_points(offers(spark, folder), skip_first))
    linkage.write.mode("overwrite").parquet(new_run_dir(spark, "hotel_merge_tree"))
    return assignments


def hotel_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest hotels grouped by price profile, with dendrogram positions; the merge tree is saved."""
    return _clusters_job(spark, folder, skip_first=False)


def hotel_clusters_skip_first(spark: SparkSession, folder: str) -> DataFrame:
    """As hotel_clusters without the alphabetically first matrix hotel."""
    return _clusters_job(spark, folder, skip_first=True)


def segments_of(df: DataFrame) -> DataFrame:
    """The cluster of every hotel with a price on a busy date: hotel_name, cluster.

    The busiest hotels are clustered by price profile.  Every other hotel
    joins the cluster whose mean profile is nearest to its own profile over
    the same dates, codes and price scale.
    """
    cells = cells_of(rel.semi_join_keys(df, checkin_date=top_dates_of(df)))
    cells = cells.where(F.col("hotel_name").isNotNull() & F.col("min_price").isNotNull() & F.col("discount_code").isin(*VALID_CODES))
    cells = cells.select("hotel_name", combo_key("checkin_date", "discount_code").alias("combo"), "min_price").checkpoint()
    busiest = top_hotels_of(df).select("hotel_name").checkpoint()
    scale = cells.join(F.broadcast(busiest), "hotel_name", "left_semi").agg(
        F.min("min_price").alias("lo"), F.max("min_price").alias("hi"), F.sort_array(F.collect_set("combo")).alias("labels")
    ).first()
    lo, hi, labels = scale
    price = F.lit(0.0) if lo == hi else (F.col("min_price") - lo) / F.lit(hi - lo) * 100
    known = F.map_from_entries(F.collect_list(F.struct("combo", price.alias("price"))))
    profiles = cells.where(F.col("combo").isin(labels)).groupBy("hotel_name").agg(known.alias("known"))
    vector = F.array(*[F.coalesce(F.col("known")[label], F.lit(-1.0)) for label in labels]).cast("array<double>")
    profiles = profiles.select("hotel_name", vector.alias("vector")).checkpoint()

    points = profiles.join(F.broadcast(busiest), "hotel_name", "left_semi")
    groups = clusters_of(points)[0].select("hotel_name", "cluster").checkpoint()
    values = points.join(groups, "hotel_name").select("cluster", F.posexplode("vector"))
    means = values.groupBy("cluster", "pos").agg(F.avg("col").alias("mean"))
    centres = means.groupBy("cluster").agg(F.transform(F.sort_array(F.collect_list(F.struct("pos", "mean"))), lambda x: x["mean"]).alias("centre"))
    others = profiles.join(F.broadcast(busiest), "hotel_name", "left_anti")
    return groups.unionByName(cluster.nearest_centre(others, centres).select("hotel_name", "cluster"))


def hotel_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every hotel's group of similar price profiles, the busiest hotels' groups being the pattern."""
    return segments_of(offers(spark, folder))
