"""Clusters around centroids, found through PCA-rotated lower bounds and verified in whole numbers.

Vectors are rotated onto the principal axes of the whole table.  Each keeps its leading
rotated coordinates and the length of the rest.  The distance between two vectors is at
least that of their leading coordinates plus the difference of the rests' lengths, so most
centroids are ruled out with a few coordinates.  The others are compared in whole numbers:
results are exact, ties included, and don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayline.llm.tables import read_table, stored

LARGEST = 1 << 27  # squared distances of 64 such components still fit in 64 bits


def whole_numbers(table: DataFrame, width: int = 64, scale: int = 64) -> DataFrame:
    """``embedding`` as ``vector``, whole numbers floor(scale * x).

    Rows whose embedding is null, has another width, or holds a null or non-finite
    component go.  Other columns than ``vec_id`` are dropped.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return table.where((F.size("embedding") == width) & F.forall("embedding", finite)).select("vec_id", whole.alias("vector"))


def first_centroids(vectors: DataFrame, count: int, seed: int = 1) -> np.ndarray:
    """The ``count`` vectors whose ids have the least SHA-256 hashes, equal hashes by their components."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(key.alias("key"), "vector").orderBy("key", "vector").limit(count).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Principal axes of the table as columns, most important first, from its width x width moments."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width + 1))  # the last row sums the components
        for batch in batches:
            own = np.column_stack([np.stack(batch["vector"].to_numpy()), np.ones(len(batch))]).astype(float)
            total += own.T @ own
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    whole = np.zeros((width + 1, width + 1))
    for cell in vectors.select("vector").mapInPandas(moments, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        whole[cell["i"], cell["j"]] = cell["value"]
    mean = whole[-1, :-1] / max(whole[-1, -1], 1)
    return np.linalg.eigh(whole[:-1, :-1] - whole[-1, -1] * np.outer(mean, mean))[1][:, ::-1]


def shortened(vectors: np.ndarray, axes: np.ndarray, leading: int) -> np.ndarray:
    """The leading rotated coordinates and the length of the rest, for every vector."""
    turned = vectors @ axes
    return np.column_stack([turned[:, :leading], np.linalg.norm(turned[:, leading:], axis=1)])


def nearest(vectors: np.ndarray, short: np.ndarray, centroids: np.ndarray, short_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (ties to the smaller number), its squared distance, and how many distances were computed."""
    bounds = ((short[:, None, :] - short_centroids[None, :, :]) ** 2).sum(axis=2)
    bounds -= 1e-9 * (bounds + (short ** 2).sum(axis=1)[:, None] + (short_centroids ** 2).sum(axis=1)[None, :]) + 1e-6  # rounding
    best = bounds.argmin(axis=1)
    least, first, computed = ((vectors - centroids[best]) ** 2).sum(axis=1), best.copy(), len(vectors)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= least) & (first != number))
        distance = ((vectors[rows] - centroid) ** 2).sum(axis=1)
        closer = (distance < least[rows]) | ((distance == least[rows]) & (number < best[rows]))
        best[rows[closer]], least[rows[closer]] = number, distance[closer]
        computed += len(rows)
    return best, least, computed


def cluster(vectors: DataFrame, count: int = 16, rounds: int = 3, leading: int = 12) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to ``count`` centroids after ``rounds`` rounds; return the rows and the centroids.

    ``vectors`` needs ``vec_id`` and ``vector`` (arrays of whole numbers, all of one width).
    A round moves every centroid that has vectors to their mean, rounded down; one without
    stays.  Fewer vectors than ``count`` give as many centroids as there are vectors.  Equal
    rows are separate vectors.  A vector with a component beyond 2**27 takes no part, as its
    distances needn't fit in 64 bits; it is returned with a null cluster and distance.
    Returns vec_id, cluster and distance (squared).  An empty table stays empty.
    """
    fits = F.forall("vector", lambda x: F.abs(x) <= LARGEST)
    table = stored(vectors.select("vec_id", "vector", fits.alias("fits")), "vectors")
    usable = table.where("fits")
    centroids = first_centroids(usable, count)
    none = F.lit(None).cast("long")
    outside = table.where("not fits").select("vec_id", none.cast("int").alias("cluster"), none.alias("distance"))
    if not len(centroids):
        return outside, centroids
    width = centroids.shape[1]
    axes = principal_axes(usable, width)

    def shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = np.stack(batch["vector"].to_numpy()) if len(batch) else np.zeros((0, width), np.int64)
            short = shortened(whole, axes, leading)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "vector": [v.astype("<i4").tobytes() for v in whole], "short": [s.tobytes() for s in short]})

    kind = table.schema["vec_id"].dataType.simpleString()
    # Ids travel as text so that nulls survive the trip through pandas.
    ready = stored(usable.select(F.col("vec_id").cast("string"), "vector").mapInPandas(shorten, "vec_id string, vector binary, short binary"), "rotated")

    def assigned(batch: pd.DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        whole = np.frombuffer(b"".join(batch["vector"]), "<i4").reshape(-1, width).astype(np.int64)
        short = np.frombuffer(b"".join(batch["short"])).reshape(len(whole), -1)
        return whole, *nearest(whole, short, centroids, shortened(centroids, axes, leading))[:2]

    for _ in range(rounds):
        def sums(batches: Iterator[pd.DataFrame], centroids: np.ndarray = centroids) -> Iterator[pd.DataFrame]:
            for batch in batches:
                whole, best, _ = assigned(batch, centroids)
                for number in np.unique(best):
                    own = whole[best == number]
                    yield pd.DataFrame({"cluster": number, "place": np.arange(width), "total": own.sum(axis=0), "members": len(own)})

        total, members = F.sum(F.col("total").cast("decimal(38,0)")), F.sum("members")
        centroids = centroids.copy()
        for row in (ready.select("vector", "short").mapInPandas(sums, "cluster int, place int, total long, members long")
                    .groupBy("cluster", "place").agg(total.alias("total"), members.alias("members")).collect()):
            centroids[row["cluster"], row["place"]] = int(row["total"]) // row["members"]

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            _, best, distance = assigned(batch, centroids)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "cluster": best, "distance": distance})

    rows = ready.mapInPandas(final, "vec_id string, cluster int, distance long")
    return rows.withColumn("vec_id", F.col("vec_id").cast(kind)).union(outside), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of all embeddings, with each cluster's and the whole table's summed distance."""
    rows, centroids = cluster(whole_numbers(read_table(spark, folder, "embeddings", "vec_id", "embedding")))
    rows = stored(rows, "clusters")
    # One row for each centroid.
    per_cluster = {r["cluster"]: int(r["total"] or 0) for r in rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    facts = spark.createDataFrame([(k, per_cluster.get(k, 0), sum(per_cluster.values()), ",".join(map(str, c.tolist()))) for k, c in enumerate(centroids)],
                                  "cluster int, cluster_inertia long, inertia long, centroid string")
    return (rows.join(F.broadcast(facts), "cluster", "left")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256")))
