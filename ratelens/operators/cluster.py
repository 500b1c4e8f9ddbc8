"""Ward hierarchical clustering as an iterative DataFrame job.

The merge tree is built in rounds of reciprocal nearest neighbours: every
pair of clusters that are each other's nearest neighbour by Ward height
merges in the same round.  Ward linkage is reducible, so this yields the
same merges and heights as merging one closest pair at a time (Murtagh,
1983).  After a round only new clusters and clusters whose neighbour merged
need a new search: for any other cluster the new cluster is no nearer than
its current neighbour (reducibility again).

Among equal heights the pair with the smallest ids merges first, and a
cluster's id is its place in the order of merges, which is not known yet while
rounds run.  So every cluster carries a key that sorts as its id will (see
``_merged_key``), and ties follow the keys, however the work is divided.

Nearest neighbours are searched among all pairs, block by block: a task meets
two blocks of at most about ``BLOCK`` clusters.  Matrix products give every height
but for rounding; the few pairs that can be the lowest are then worked out exactly.

Dendrogram positions and the flat cut use pointer jumping over the merge
tree, so they take O(log depth) joins whatever the tree's shape.

Rounds go on while more than ``TASK_CLUSTERS`` clusters are left.  The rest,
the top of the tree, is merged one closest pair at a time in a single task,
where more tasks would only wait for each other.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.operators.ordering import number_rows

TASK_CLUSTERS = 2_000
BLOCK = 2_000
_EXACT_PAIRS = 50_000


def _sq_dist(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)


def _lowest(ids: np.ndarray, sizes: np.ndarray, centres: np.ndarray, others: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that have another cluster among ``others``, the place of the one at the least Ward height, and that height.

    On a tie the first of ``others`` wins.
    """
    other_ids, other_sizes, other_centres = others
    weight = 2 * sizes[:, None] * other_sizes / (sizes[:, None] + other_sizes)
    norms = (centres**2).sum(axis=1)[:, None] + (other_centres**2).sum(axis=1)
    rough = weight * (norms - 2 * centres @ other_centres.T)
    rough[ids[:, None] == other_ids] = np.inf
    error = weight * norms * (8 * (centres.shape[1] + 8) * np.finfo(float).eps)
    row, at = np.nonzero((rough - error <= (rough + error).min(axis=1)[:, None]) & np.isfinite(rough))
    height = np.zeros(len(row))
    for low in range(0, len(row), _EXACT_PAIRS):
        part = slice(low, low + _EXACT_PAIRS)
        squares = np.zeros(len(row[part]))
        # Summed coordinate by coordinate, as in the last task, so that equal heights stay equal.
        for one, other in zip(centres[row[part]].T, other_centres[at[part]].T, strict=True):
            squares += (one - other) ** 2
        height[part] = np.sqrt(weight[row[part], at[part]] * squares)
    best = np.lexsort((at, height, row))
    best = best[np.flatnonzero(np.diff(row[best], prepend=-1))]
    return row[best], at[best], height[best]


def _with_nearest(active: DataFrame, seekers: DataFrame, left: int) -> DataFrame:
    """The ``left`` active clusters, where each of the ``seekers`` has its nearest other as ``nn`` at height ``h``, ties to the smaller key."""
    blocks = math.ceil(left / BLOCK)
    every, own = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    asked = seekers.select("id", "size", "centroid", own.alias("row"), every.alias("column"))
    met = active.select("id", "key", "size", "centroid", own.alias("column"), every.alias("row"))
    met = met.toDF(*met.columns)  # columns of its own, as seekers come from the same table

    def search(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        names = ["id", "h", "okey", "nn"]
        if one.empty or other.empty:
            return pd.DataFrame([], columns=names)
        keys = [tuple(key) for key in other["key"]]
        other = other.iloc[sorted(range(len(keys)), key=keys.__getitem__)]
        sides = [(side["id"].to_numpy(), side["size"].to_numpy(float), np.stack(side["centroid"].tolist())) for side in (one, other)]
        row, at, height = _lowest(*sides[0], sides[1])
        return pd.DataFrame(dict(zip(names, (sides[0][0][row], height, other["key"].iloc[at].tolist(), sides[1][0][at]), strict=True)))

    pairs = asked.groupBy("row", "column").cogroup(met.groupBy("row", "column"))
    found = pairs.applyInPandas(search, "id long, h double, okey array<double>, nn long").select("id", F.struct("h", "okey", "nn").alias("found"))
    # Brought together by one aggregate, as a join would need more jobs in every round.
    known = active.select("id", F.struct("key", "size", "first", "centroid", "nn", "h").alias("known"))
    both = known.unionByName(found, allowMissingColumns=True).groupBy("id").agg(F.first("known", ignorenulls=True).alias("known"), F.min("found").alias("found"))
    nearest = [F.coalesce(f"found.{c}", f"known.{c}").alias(c) for c in ("nn", "h")]
    return both.select("id", "known.key", "known.size", "known.first", "known.centroid", *nearest)


def _pair_copies(active: DataFrame) -> DataFrame:
    """Make clusters at the same place each other's ``nn`` two by two, in the order of their keys.

    They merge in this order, each new one behind the rest.  By the smallest key
    alone all would have the same neighbour, and only one pair could merge in a round.
    """
    same = Window.partitionBy("centroid").orderBy("key")
    partner = F.when(F.row_number().over(same) % 2 == 1, F.lead("id").over(same)).otherwise(F.lag("id").over(same))
    paired = active.withColumn("partner", partner)
    height = F.when(F.col("partner").isNotNull(), 0.0).otherwise(F.col("h"))
    return paired.withColumns({"nn": F.coalesce("partner", "nn"), "h": height}).drop("partner")


def _merged_key(height: float, a: tuple, b: tuple, size: int) -> tuple:
    """The sort key of the cluster made from those with the keys ``a`` and ``b``.

    A leaf has the key (-1, id).  Merges sort by height.  Those of equal height
    wait in a queue for their parts, and the one whose smaller part comes first
    leaves first.  So a merge leaves in the turn of the latest of: its own
    smaller part, and the turns of its parts of the same height.  The key holds
    the height, the key of that turn, and the size, as a part leaves before the whole.
    """
    turns = [min(a, b), *(key[1:-1] for key in (a, b) if key[0] == height)]
    return (height, *max(turns), float(size))


def _merged_key_column(height: Column, a: Column, b: Column, size: Column) -> Column:
    """``_merged_key`` as a column; keys are arrays."""
    waits = [F.when(key[0] == height, F.slice(key, 2, F.size(key) - 2)) for key in (a, b)]
    return F.concat(F.array(height), F.array_max(F.array(F.least(a, b), *waits)), F.array(size.cast("double")))


def _merge_closest(keys: list[tuple], sizes: np.ndarray, centroids: np.ndarray) -> list[tuple[int, int, float]]:
    """Merge all clusters one closest pair at a time; merge k makes cluster n + k.

    Returns both clusters of each merge and its height.  Equal heights go to the
    pair with the smallest (smaller, larger) keys; the keys of new clusters are
    added to ``keys``.
    """
    n = len(sizes)
    size, centre = np.zeros(2 * n - 1), np.zeros((centroids.shape[1], 2 * n - 1))
    size[:n], centre[:, :n] = sizes, centroids.T

    def heights(one: int, others: np.ndarray) -> np.ndarray:
        weight = 2 * size[one] * size[others] / (size[one] + size[others])
        # Summed coordinate by coordinate, as the rounds do, so that equal heights stay equal.
        return np.sqrt(weight * ((centre[:, others] - centre[:, one, None]) ** 2).sum(axis=0))

    def nearest(one: int) -> int:
        tied = np.flatnonzero(height[one] == height[one].min())
        return int(tied[0]) if len(tied) == 1 else min(tied.tolist(), key=keys.__getitem__)

    height = np.full((2 * n - 1, 2 * n - 1), np.inf)
    for i in range(n - 1):
        height[i, i + 1 : n] = height[i + 1 : n, i] = heights(i, np.arange(i + 1, n))
    near, least = np.zeros(2 * n - 1, np.int64), np.full(2 * n - 1, np.inf)
    near[:n] = [nearest(i) for i in range(n)]
    least[:n] = height[np.arange(n), near[:n]]
    merges = []
    for new in range(n, 2 * n - 1):
        tied = np.flatnonzero(least == least.min()).tolist()
        a = min(tied, key=lambda i: sorted((keys[i], keys[near[i]]))) if len(tied) > 2 else tied[0]
        b = int(near[a])
        # Rounding must not put a merge below its parts.
        top = max(float(least[a]), keys[a][0], keys[b][0])
        merges.append((a, b, top))
        size[new] = size[a] + size[b]
        keys.append(_merged_key(top, keys[a], keys[b], int(size[new])))
        centre[:, new] = (size[a] * centre[:, a] + size[b] * centre[:, b]) / size[new]
        height[[a, b]], height[:, [a, b]], least[[a, b]] = np.inf, np.inf, np.inf
        rest = np.flatnonzero(np.isfinite(least))
        if not len(rest):
            break
        height[rest, new] = height[new, rest] = heights(new, rest)
        for i in rest[(near[rest] == a) | (near[rest] == b)].tolist():
            near[i] = nearest(i)
        for i in rest[height[rest, new] <= height[rest, near[rest]]].tolist():
            if (height[i, new], keys[new]) < (height[i, near[i]], keys[near[i]]):
                near[i] = new
        near[new] = nearest(new)
        rest = np.append(rest, new)
        least[rest] = height[rest, near[rest]]
    return merges


def _finish(active: DataFrame, n: int) -> DataFrame:
    """All merges of the clusters that are left, found in one task."""

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        ids, sizes, firsts = (frame[c].tolist() for c in ("id", "size", "first"))
        keys = [tuple(key) for key in frame["key"]]
        merges = _merge_closest(keys, np.array(sizes, float), np.stack(frame["centroid"].tolist()))
        rows = []
        for (a, b, height), key in zip(merges, keys[len(ids) :], strict=True):
            sizes.append(sizes[a] + sizes[b])
            firsts.append(min(firsts[a], firsts[b]))
            ids.append(sizes[-1] * n + firsts[-1])
            rows.append((key, ids[a], ids[b], height, sizes[-1], ids[-1]))
        return pd.DataFrame(rows, columns=["key", "a", "b", "height", "size", "new_id"])

    schema = "key array<double>, a long, b long, height double, size long, new_id long"
    return active.select("id", "key", "size", "first", "centroid").groupBy().applyInPandas(merge, schema)


def _merge_pairs(active: DataFrame, n: int) -> DataFrame:
    """The clusters after all that are each other's ``nn`` have merged; new ones have their parts ``a`` and ``b`` and no ``nn``."""
    one = F.struct("id", "key", "size", "first", "centroid", "nn", "h")
    # Only two that are each other's neighbour meet here.
    met = active.groupBy(F.least("id", "nn"), F.greatest("id", "nn")).agg(F.min(one).alias("x"), F.max(one).alias("y"))
    x, y = F.col("x"), F.col("y")
    height, size, first = F.greatest(x["h"], x["key"][0], y["key"][0]), x["size"] + y["size"], F.least(x["first"], y["first"])
    centroid = F.zip_with(x["centroid"], y["centroid"], lambda p, q: (p * x["size"] + q * y["size"]) / size)
    new = {
        "id": size * F.lit(n) + first, "key": _merged_key_column(height, x["key"], y["key"], size), "size": size, "first": first, "centroid": centroid,
        "nn": F.lit(None), "h": F.lit(None), "a": x["id"], "b": y["id"], "height": height,
    }
    merges = x["id"] != y["id"]
    return met.select(*[F.when(merges, value).otherwise(x[c] if c in ("id", "key", "size", "first", "centroid", "nn", "h") else None).alias(c) for c, value in new.items()])


def _merge_rounds(active: DataFrame, n: int, stop: int) -> tuple[list[DataFrame], DataFrame]:
    """Merge reciprocal nearest neighbours until at most ``stop`` clusters are left: the merges and those clusters."""
    merges: list[DataFrame] = []
    left, copies, last = n, True, None
    active = active.withColumns({"nn": F.lit(None).cast("long"), "h": F.lit(None).cast("double")})
    while left > stop:
        if copies:
            active = _pair_copies(active).checkpoint()
        asking = active.where(F.col("nn").isNull())
        if merges:
            gone = merges[-1].select(F.explode(F.array("a", "b")).alias("nn"))
            asking = asking.unionByName(active.join(gone, "nn", "left_semi").select(*active.columns))
        after = _merge_pairs(_with_nearest(active, asking, left), n).checkpoint()
        # Estimated sizes multiply in joins and would explode over the rounds; that of a cached table is known.
        after = after.persist()
        left, copies = after.agg(F.count(F.lit(1)), F.coalesce(F.bool_or(F.col("height") == 0), F.lit(False))).first()
        if last:
            last.unpersist()
        made = after.where(F.col("a").isNotNull())
        merges.append(made.select("key", "a", "b", "height", "size", F.col("id").alias("new_id")))
        active, last = after.drop("a", "b", "height"), after
    if last:
        last.unpersist()
    return merges, active


def ward_linkage(
    points: DataFrame, key: str = "hotel_name", vector: str = "vector", task_clusters: int = TASK_CLUSTERS
) -> tuple[DataFrame, DataFrame]:
    """Ward merge tree over ``points``.

    Returns ``(linkage, leaves)``: linkage has step, left_id, right_id
    (left_id < right_id), height and size, with merge ``step`` creating
    cluster ``n + step``; leaves maps leaf id 0..n-1 (by ``key`` in
    code-point order) to ``key``.  The last ``task_clusters`` clusters are
    merged in one task.
    """
    leaves = number_rows(points.select(key, vector), [key], out="id").checkpoint(eager=True)
    n = leaves.count()
    schema = "step long, left_id long, right_id long, height double, size long"
    if n < 2:
        return points.sparkSession.createDataFrame([], schema), leaves.select("id", key)
    # A cluster's working id is unique for its (size, smallest leaf): clusters
    # sharing a smallest leaf are nested and differ in size.
    start = leaves.select(
        "id", F.array(F.lit(-1.0), F.col("id").cast("double")).alias("key"), F.lit(1).cast("long").alias("size"), F.col("id").alias("first"),
        F.col(vector).cast("array<double>").alias("centroid"),
    )
    merges, active = _merge_rounds(start, n, max(task_clusters, 1))
    merges.append(_finish(active, n).checkpoint())  # numbering reads it more than once
    allm = merges[0]
    for m in merges[1:]:
        allm = allm.unionByName(m)
    ordered = number_rows(allm, ["key"], out="step").checkpoint(eager=True)
    final_id = ordered.select(F.col("new_id").alias("tid"), (F.col("step") + F.lit(n)).alias("fid"))

    def relabel(col: str) -> Column:
        return F.when(F.col(col) < n, F.col(col)).otherwise(F.col(f"{col}_f"))

    lab = (
        ordered.join(final_id.toDF("a", "a_f"), "a", "left").join(final_id.toDF("b", "b_f"), "b", "left")
        .select("step", relabel("a").alias("x"), relabel("b").alias("y"), "height", "size")
    )
    linkage = lab.select(
        F.col("step").cast("long"), F.least("x", "y").cast("long").alias("left_id"),
        F.greatest("x", "y").cast("long").alias("right_id"), F.col("height").cast("double"), F.col("size").cast("long"),
    )
    return linkage, leaves.select("id", key)


def nearest_centre(points: DataFrame, centres: DataFrame, vector: str = "vector") -> DataFrame:
    """Add ``cluster``: the number of the centre at least Euclidean distance, ties to the smaller number.

    ``centres`` has ``cluster`` and ``centre``, a row per cluster.  They travel
    to every task as one array, so pass only a bounded number.
    """
    every = centres.agg(F.collect_list(F.struct("cluster", "centre"))).scalar()
    ranked = F.transform("_every", lambda c: F.struct(_sq_dist(c["centre"], F.col(vector)).alias("distance"), c["cluster"].alias("cluster")))
    return points.withColumn("_every", every).withColumn("cluster", F.array_min(ranked)["cluster"]).drop("_every")


def _jump(nodes: DataFrame, value: str) -> DataFrame:
    """Pointer jumping: (id, anc, <value>) -> (id, root, sum of <value> along the path).

    ``anc`` is each node's parent (NULL at a root).  Each pass adds the
    ancestor's sum and skips to the ancestor's ancestor, so the number of
    passes is logarithmic in the depth.
    """
    cur = nodes.select("id", "anc", F.col(value).alias("acc"), F.col("id").alias("top")).checkpoint(eager=True)
    while not cur.where(F.col("anc").isNotNull()).isEmpty():
        up = cur.select(F.col("id").alias("anc"), F.col("anc").alias("anc2"), F.col("acc").alias("acc2"), F.col("top").alias("top2"))
        cur = cur.join(up, "anc", "left").select(
            "id",
            F.when(F.col("anc").isNull(), F.lit(None)).otherwise(F.col("anc2")).cast("long").alias("anc"),
            (F.col("acc") + F.coalesce(F.col("acc2"), F.lit(0))).alias("acc"),
            F.when(F.col("anc").isNull(), F.col("top")).otherwise(F.col("top2")).alias("top"),
        ).checkpoint(eager=True)
    return cur


def _children(linkage: DataFrame, n_col: Column) -> DataFrame:
    return linkage.select(
        (F.col("step") + n_col).alias("parent"), "left_id", "right_id", "height", "size"
    )


def dendrogram_layout(linkage: DataFrame, leaves: DataFrame, key: str = "hotel_name") -> DataFrame:
    """Each leaf's left-to-right position (left child first) and its first merge height."""
    n = leaves.count()
    if n == 1:
        return leaves.select(key, F.lit(0).alias("position"), F.lit(0.0).alias("first_merge_height"))
    kids = _children(linkage, F.lit(n))
    sizes = kids.select(F.col("parent").alias("id"), F.col("size").alias("sz")).unionByName(
        leaves.select("id", F.lit(1).cast("long").alias("sz"))
    )
    left = kids.join(sizes.toDF("left_id", "lsz"), "left_id")
    edges = left.select(F.col("left_id").alias("id"), F.col("parent").alias("anc"), F.lit(0).cast("long").alias("off"), "height").unionByName(
        left.select(F.col("right_id").alias("id"), F.col("parent").alias("anc"), F.col("lsz").alias("off"), "height")
    )
    root = kids.agg(F.max("parent").alias("id")).select("id", F.lit(None).cast("long").alias("anc"), F.lit(0).cast("long").alias("off"), F.lit(None).cast("double").alias("height"))
    nodes = edges.unionByName(root)
    pos = _jump(nodes, "off")
    out = leaves.join(pos.select("id", F.col("acc").alias("position")), "id").join(
        edges.select("id", F.col("height").alias("first_merge_height")), "id"
    )
    return out.select(key, F.col("position").cast("int"), "first_merge_height")


def cluster_cut(linkage: DataFrame, leaves: DataFrame, key: str = "hotel_name", ratio: float = 0.7) -> DataFrame:
    """Flat clusters: leaves joined by merges all strictly below ``ratio`` x the top height.

    Clusters are numbered 1, 2, ... in code-point order of their smallest key.
    """
    n = leaves.count()
    top = linkage.agg(F.max("height")).scalar()
    kids = _children(linkage, F.lit(n))
    below = kids.where(F.col("height") < top * F.lit(ratio))
    edges = below.select(F.col("left_id").alias("id"), F.col("parent").alias("anc")).unionByName(
        below.select(F.col("right_id").alias("id"), F.col("parent").alias("anc"))
    )
    all_ids = leaves.select("id").unionByName(kids.select(F.col("parent").alias("id")))
    nodes = all_ids.join(edges, "id", "left").withColumn("zero", F.lit(0).cast("long"))
    roots = _jump(nodes, "zero")
    member = leaves.join(roots.select("id", "top"), "id")
    first = member.groupBy("top").agg(F.min(key).alias("_first"))
    numbered = number_rows(first, ["_first"], out="_c")
    return member.join(numbered.select("top", (F.col("_c") + 1).cast("int").alias("cluster")), "top").select(key, "cluster")
