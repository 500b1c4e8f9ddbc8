"""Connected components of a link table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two columns of one ordered type, a row per undirected link;
    rows with a null are no links.  Returns ``node`` and ``component``.

    Every round first points a node's larger neighbours at its smallest one,
    then does the same for its smaller neighbours.  Both steps keep components
    whole and never hold more rows than there are links.  The rounds end when
    every node points straight at its component's smallest node, after about
    the logarithm of the longest chain.  Each round is a reliable checkpoint.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    high, low = F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")
    stars = links.where((F.col(a) != F.col(b))).select(high, low).distinct().checkpoint()
    state = None
    while True:
        both = stars.union(stars.select("parent", "node"))
        least = both.groupBy("node").agg(F.min("parent").alias("least"))
        nearest = least.select("node", F.least("node", "least").alias("least"))
        larger = stars.select(F.col("parent").alias("node"), F.col("node").alias("other"))
        stars = larger.join(nearest, "node").select(F.col("other").alias("node"), F.col("least").alias("parent")).distinct()
        smallest = stars.groupBy("node").agg(F.min("parent").alias("least"))
        joined = stars.join(smallest, "node")
        stars = (
            joined.select(F.col("parent").alias("node"), F.col("least").alias("parent"))
            .union(smallest.select("node", F.col("least").alias("parent")))
            .where("node != parent").distinct().checkpoint()
        )
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = stars.select("parent").distinct()
    return stars.select("node", F.col("parent").alias("component")).union(
        roots.select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    )
