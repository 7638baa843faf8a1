"""Deterministic k-means (Lloyd iterations) as DataFrame jobs.

* Initial centres come from a k-means|| style seeding whose random choices
  are hashes of the seed and the vector - repeatable and independent of row
  order and partitioning.
* Each iteration assigns every point to its nearest centre (ties to the lower
  cluster id; at most ``k`` centres travel with the task) and recomputes the
  means with an aggregate.  Coordinates are summed as decimals,
  so the means do not depend on summation order either.
* Points with the same vector are one weighted point, so every pass reads distinct vectors only.
* Iteration stops when the centres no longer change, or after ``max_iter``.
  At that fixed point every point's centre is the mean of its cluster and its
  nearest centre.  Clusters that lose all points are dropped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Products of a coordinate and a weight keep all 18 places: coordinates below 10**6, fewer than 10**12 equal points.
COORDINATE_TYPE, WEIGHT_TYPE = "decimal(24,18)", "decimal(12,0)"
TASK_POINTS = 10_000


def nearest_centre(vec: Column, centres: dict[int, list[float]]) -> Column:
    """Cluster id of the nearest centre (squared Euclidean distance), ties to the lower id; NULL without centres.

    A vectorised pandas UDF: each Arrow batch of points meets the (at most
    ``k``) centres in one numpy distance matrix.  The centres travel inside the
    UDF, so nothing is recompiled between iterations.
    """
    if not centres:
        return F.lit(None).cast("int")
    ids = np.array(sorted(centres), dtype=np.int64)
    coords = np.array([centres[i] for i in ids], dtype=float)

    @F.pandas_udf(T.IntegerType())
    def nearest(v: pd.Series) -> pd.Series:
        if len(v) == 0:
            return pd.Series([], dtype="int32")
        pts = np.stack(v.to_numpy()).astype(float)
        d = ((pts[:, None, :] - coords[None, :, :]) ** 2).sum(axis=2)
        return pd.Series(ids[np.argmin(d, axis=1)].astype("int32"))

    return nearest(vec)


def nearest_distance(vec: Column, centres: list[list[float]]) -> Column:
    """Squared Euclidean distance to the nearest of ``centres``."""
    coords = np.array(centres, dtype=float)

    @F.pandas_udf(T.DoubleType())
    def nearest(v: pd.Series) -> pd.Series:
        if len(v) == 0:
            return pd.Series([], dtype=float)
        pts = np.stack(v.to_numpy()).astype(float)
        return pd.Series(((pts[:, None, :] - coords[None, :, :]) ** 2).sum(axis=2).min(axis=1))

    return nearest(vec)


def _uniform(seed: str, salt: int) -> Column:
    """A repeatable value in (0, 1) per distinct vector, from a hash of seed, salt and vector."""
    bits = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.to_json(F.col("vec"))), F.lit(1 << 52))
    return (bits.cast("double") + F.lit(1.0)) / F.lit(float((1 << 52) + 2))


def _weighted_plus_plus(cands: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ seeding on a small weighted candidate set (rows of ``cands``)."""
    chosen = [int(np.argmax(weights))]
    d2 = ((cands - cands[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < min(k, len(cands)):
        p = weights * d2
        if p.sum() <= 0:
            break
        nxt = int(rng.choice(len(cands), p=p / p.sum()))
        chosen.append(nxt)
        d2 = np.minimum(d2, ((cands - cands[nxt]) ** 2).sum(axis=1))
    return cands[chosen]


def weighted_points(points: DataFrame) -> DataFrame:
    """Distinct vectors with the number of points that have each (vec, weight)."""
    return points.groupBy("vec").agg(F.count("*").alias("weight"))


def initial_centres(points: DataFrame, k: int, seed: str, dim: int, rounds: int = 5) -> dict[int, list[float]]:
    """Scalable k-means++ style seeding (k-means||) on weighted points, made repeatable.

    Each round keeps the ``2k`` distinct vectors with the largest
    ``distance^2 / -ln(u)`` (a weighted sample without replacement, ``u`` a hash
    of seed, round and vector), so the picks do not depend on partitioning.
    The at most ``1 + rounds * 2k`` candidates are weighted by the points
    nearest to them and reduced to ``k`` centres with seeded k-means++ on the
    driver; only this bounded candidate table is collected.
    """
    order = F.md5(F.concat(F.lit(f"{seed}|"), F.to_json(F.col("vec"))))
    first = points.orderBy(order, F.to_json(F.col("vec"))).limit(1).collect()
    if not first:
        return {}
    cands = [[float(x) for x in first[0]["vec"]]]
    for r in range(rounds):
        score = nearest_distance(F.col("vec"), cands) / -F.log(_uniform(seed, r))
        picked = points.select("vec", score.alias("s")).where(F.col("s") > 0) \
            .orderBy(F.col("s").desc(), F.to_json(F.col("vec"))).limit(2 * k).collect()
        cands += [[float(x) for x in row["vec"]] for row in picked]
    ids = {i: c for i, c in enumerate(cands)}
    counts = points.groupBy(nearest_centre(F.col("vec"), ids).alias("c")).agg(F.sum("weight").alias("n")).collect()
    weights = np.zeros(len(cands))
    for row in counts:
        weights[int(row["c"])] = row["n"]
    rng = np.random.default_rng(int.from_bytes(seed.encode(), "little") % (1 << 32))
    centres = _weighted_plus_plus(np.array(cands), weights, k, rng)
    return {i: [float(x) for x in c] for i, c in enumerate(centres)}


def lloyd_step(points: DataFrame, centres: dict[int, list[float]], dim: int) -> dict[int, list[float]]:
    labelled = points.select(nearest_centre(F.col("vec"), centres).alias("cluster"), "vec", "weight")
    weight = F.col("weight").cast(WEIGHT_TYPE)
    # Map tasks combine their points into at most k partial sums.
    sums = labelled.groupBy("cluster").agg(
        F.sum("weight").alias("n"), *[F.sum(F.col("vec")[j].cast(COORDINATE_TYPE) * weight).alias(f"s{j}") for j in range(dim)])
    out = {}
    for r in sums.collect():
        out[int(r["cluster"])] = [float(r[f"s{j}"] / r["n"]) for j in range(dim)]
    return out


def fit_kmeans(points: DataFrame, k: int = 50, max_iter: int = 1000, seed: str = "1",
               dim: int | None = None) -> tuple[dict[int, list[float]], int]:
    """Fit on ``points`` (a column ``vec`` of fixed-length double arrays).

    ``points`` should be a stored (checkpointed or written) table: lost cache blocks
    are computed from it again.  Returns the centres by cluster id and the iterations run.
    """
    if dim is None:
        first = points.select("vec").limit(1).collect()
        dim = len(first[0]["vec"]) if first else 0
    # The iterations read a cache over the stored table; a lost block is
    # re-read from the table, not recomputed from the raw inputs.
    cached = weighted_points(points).persist()
    try:
        # Every task of a pass starts Python anew, so a pass has no more tasks than its points need.
        few = cached.coalesce(max(1, -(-cached.count() // TASK_POINTS)))
        centres = initial_centres(few, k, seed, dim)
        if not centres:
            return {}, 0
        for it in range(1, max_iter + 1):
            updated = lloyd_step(few, centres, dim)
            if updated == centres:
                return centres, it
            centres = updated
        return centres, max_iter
    finally:
        cached.unpersist()


def assign(points: DataFrame, centres: dict[int, list[float]]) -> DataFrame:
    """Add ``cluster`` (nearest centre) and ``centroid`` (that centre's vector); both are NULL without centres."""
    points = points.withColumn("cluster", nearest_centre(F.col("vec"), centres).cast("int"))
    if not centres:
        return points.withColumn("centroid", F.lit(None).cast("array<double>"))
    lookup = F.create_map(*[x for i, c in sorted(centres.items())
                            for x in (F.lit(i), F.array(*[F.lit(float(v)) for v in c]))])
    return points.withColumn("centroid", lookup[F.col("cluster")])
