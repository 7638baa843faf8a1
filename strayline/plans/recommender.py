"""The animal recommenders: scaler, clusters, neighbour index and serving joins.

Training animals are the feature-table rows whose four features (age in
weeks, weight, affinity, health) are all known.  The scaler's bounds and the
cluster centres are tiny control tables (4 and at most 50 rows) and are the
only things that reach the driver; everything else stays distributed.  The
stored parts (bounds, centres, neighbour index, features) are Parquet tables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strayline.operators import kmeans
from strayline.operators.blocks import DEFAULT_BLOCK_ROWS, block_count, block_pairs
from strayline.operators.joins import bounded_collect
from strayline.operators.similarity import cosine_matches, cosine_top_k
from strayline.plans.features import build_features
from strayline.plans.notices import current_notices
from strayline.session import work_path
from strayline.sources.tables import read_table

FEATURES = ["age_weeks", "weight_kg", "affinity", "health"]
K_CLUSTERS, MAX_ITER, SEED = 50, 1000, "1"
K_NEIGHBORS = 10


def training_rows(features: DataFrame) -> DataFrame:
    keep = F.lit(True)
    for f in FEATURES:
        keep = keep & F.col(f).isNotNull()
    return features.where(keep)


def stored_training(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Training rows written once to the shared folder and read back.

    Later stages (bounds, many clustering passes, neighbour search) read the
    stored table instead of re-parsing the raw notices, and it survives the
    loss of an executor.
    """
    folder = folder or work_path(spark, "training")
    training_rows(build_features(spark, root)).select("desertion_no", *FEATURES) \
        .write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def bounds_of(training: DataFrame) -> DataFrame:
    aggs = []
    for f in FEATURES:
        aggs += [F.min(F.col(f).cast("double")).alias(f"{f}_min"), F.max(F.col(f).cast("double")).alias(f"{f}_max")]
    wide = training.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{f}_min").alias("min_value"),
                              F.col(f"{f}_max").alias("max_value")) for f in FEATURES])
    return wide.select(F.inline(rows))


def collect_bounds(bounds: DataFrame) -> dict[str, tuple[float, float]]:
    rows = bounded_collect(bounds, len(FEATURES), "feature bounds")
    return {r["feature"]: (r["min_value"], r["max_value"]) for r in rows}


def scaled_vector(bounds: dict[str, tuple[float, float]], columns: dict | None = None):
    """``(x - min) / (max - min)`` per feature in order; a zero range scales to 0; no clipping."""
    parts = []
    for f in FEATURES:
        lo, hi = bounds[f]
        x = (columns or {}).get(f, F.col(f)).cast("double")
        if lo is None or hi is None:
            parts.append(F.lit(None).cast("double"))
        elif hi - lo == 0:
            parts.append(F.when(x.isNotNull(), F.lit(0.0)))
        else:
            parts.append((x - F.lit(lo)) / F.lit(hi - lo))
    return F.array(*parts)


def feature_bounds(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Minimum and maximum of each feature over the training animals (the scaler's fit), stored."""
    target = target or work_path(spark, "feature_bounds")
    bounds_of(stored_training(spark, root)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _scaled(spark, root, folder=None):
    training = stored_training(spark, root, folder)
    bounds = collect_bounds(bounds_of(training))
    return training.select("desertion_no", scaled_vector(bounds).alias("vec")), bounds


def scaled_features(spark: SparkSession, root: str) -> DataFrame:
    """Each training animal's four features scaled to the unit range with the stored bounds."""
    vectors, _ = _scaled(spark, root)
    return vectors


def similar_animals(spark: SparkSession, root: str, k: int = K_NEIGHBORS, target: str | None = None) -> DataFrame:
    """Each training animal's ``k`` most similar other animals by cosine, over all animals; stored."""
    vectors, _ = _scaled(spark, root)
    edges = cosine_top_k(vectors, "desertion_no", "vec", k)
    target = target or work_path(spark, "neighbour_index")
    edges.select("desertion_no", F.col("neighbor_id").alias("neighbor_no"), "rank", "cosine") \
        .write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def similar_animals_approx(spark: SparkSession, root: str, k: int = K_NEIGHBORS, probes: int = 12) -> DataFrame:
    """Approximate ten most similar animals by cosine, searching only the ``probes`` nearest cells of the grid."""
    vectors, _ = _scaled(spark, root)
    edges = cosine_top_k(vectors, "desertion_no", "vec", k, probes=probes)
    return edges.select("desertion_no", F.col("neighbor_id").alias("neighbor_no"), "rank", "cosine")


def neighbor_lists_of(edges: DataFrame) -> DataFrame:
    """Neighbour ids of each animal in rank order (at most k per animal)."""
    grouped = edges.groupBy("desertion_no").agg(F.sort_array(F.collect_list(F.struct("rank", "neighbor_no"))).alias("l"))
    return grouped.select("desertion_no", F.transform("l", lambda x: x["neighbor_no"]).alias("neighbors"))


def neighbor_lists(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """The stored form of the neighbour index: one ordered list per training animal.

    ``model`` is the folder of a built recommender; without one the index is built anew.
    """
    return spark.read.parquet(f"{model}/neighbours") if model else neighbor_lists_of(similar_animals(spark, root))


def similar_animal_rows(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Full notice rows of the stored similar animals of every animal someone asked to adopt."""
    lists = neighbor_lists(spark, root, model)
    edges = lists.select("desertion_no", F.posexplode("neighbors").alias("place", "neighbor_no")) \
        .select("desertion_no", (F.col("place") + 1).alias("rank"), "neighbor_no")
    seeds = read_table(spark, root, "adoption_inquiries", ["desertion_no"]) \
        .where(F.col("desertion_no").isNotNull()) \
        .select(F.col("desertion_no").cast("string").alias("seed_no")).distinct()
    picked = edges.join(seeds, edges["desertion_no"] == seeds["seed_no"], "inner") \
        .select("seed_no", "rank", "neighbor_no")
    notices = current_notices(spark, root).select(
        F.col("desertion_no").alias("neighbor_no"), "kind_nm", "color", "age_text", "weight_text", "sex",
        "neuter_yn", "process_state", "care_nm")
    return picked.join(notices, "neighbor_no", "left").select(
        "seed_no", "rank", "neighbor_no", "kind_nm", "color", "age_text", "weight_text", "sex", "neuter_yn",
        "process_state", "care_nm")


# --------------------------------------------------------------------------- clusters

def fit_clusters(spark: SparkSession, vectors: DataFrame, k: int = K_CLUSTERS, max_iter: int = MAX_ITER,
                 seed: str = SEED, folder: str | None = None):
    """Fit the clusters on stored vectors; returns (labelled vectors, centres)."""
    folder = folder or work_path(spark, "cluster_input")
    vectors.write.mode("overwrite").parquet(folder)
    points = spark.read.parquet(folder)
    centres, _ = kmeans.fit_kmeans(points, k, max_iter, seed, dim=len(FEATURES))
    return kmeans.assign(points, centres), centres


def centres_frame(spark: SparkSession, centres: dict[int, list[float]]) -> DataFrame:
    rows = [(int(i), [float(x) for x in c]) for i, c in sorted(centres.items())]
    return spark.createDataFrame(rows, "cluster int, centroid array<double>")


def labelled_vectors(spark: SparkSession, root: str, k: int = K_CLUSTERS, max_iter: int = MAX_ITER,
                     seed: str = SEED, target: str | None = None) -> DataFrame:
    """Scaled vectors with cluster and centroid; the centres are stored in ``target``."""
    vectors, _ = _scaled(spark, root)
    labelled, centres = fit_clusters(spark, vectors, k, max_iter, seed)
    target = target or work_path(spark, "centres")
    centres_frame(spark, centres).write.mode("overwrite").parquet(target)
    return labelled


def animal_clusters(spark: SparkSession, root: str, k: int = K_CLUSTERS, max_iter: int = MAX_ITER,
                    seed: str = SEED, target: str | None = None) -> DataFrame:
    """Fifty clusters of the scaled training vectors; every animal labelled; centres stored."""
    return labelled_vectors(spark, root, k, max_iter, seed, target).select("desertion_no", "cluster", "centroid")


def cluster_sample(spark: SparkSession, root: str, n: int = 5, seed: str = "1", model: str | None = None) -> DataFrame:
    """A repeatable random pick of ``n`` animals per cluster (MD5 order of seed, cluster and id)."""
    labelled = spark.read.parquet(f"{model}/labels") if model else animal_clusters(spark, root)
    key = F.md5(F.concat_ws("|", F.lit(seed), F.col("cluster").cast("string"), F.col("desertion_no")))
    w = Window.partitionBy("cluster").orderBy(key, F.col("desertion_no"))
    picked = labelled.withColumn("pick", F.row_number().over(w)).where(F.col("pick") <= n)
    return picked.select("cluster", "desertion_no", F.col("pick").cast("int").alias("pick"))


TILE = 1 << 16  # distances held at a time; they stay in a core's cache


def _silhouette_kernel(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
    """For each vector its summed distances to the members of every cluster, as two lists in step."""
    if q.empty or c.empty:
        return pd.DataFrame({name: pd.Series([], dtype=object) for name in ("vec", "others", "dist_sums")})
    c = c.sort_values("ccluster", kind="mergesort")
    qv, cv = (np.stack(side.to_numpy()).astype(float).T.copy() for side in (q["vec"], c["cvec"]))
    cnt = c["cnt"].to_numpy().astype(float)
    clusters, starts = np.unique(c["ccluster"].to_numpy(), return_index=True)
    sums = np.zeros((len(q), len(clusters)))
    for k, (begin, end) in enumerate(zip(starts, [*starts[1:], len(c)])):
        for a in range(begin, end, TILE // 64):
            near = slice(a, min(a + TILE // 64, end))
            step = TILE // (near.stop - a)
            for at in range(0, len(q), step):
                squared = np.zeros((len(qv[0][at:at + step]), near.stop - a))
                for x, y in zip(qv, cv):
                    apart = x[at:at + step, None] - y[near]
                    apart *= apart
                    squared += apart
                sums[at:at + step, k] += np.sqrt(squared, out=squared) @ cnt[near]
    return pd.DataFrame({"vec": q["vec"].to_numpy(), "others": pd.Series([clusters.astype("int32")] * len(q), dtype=object),
                         "dist_sums": pd.Series(list(sums), dtype=object)})


def silhouette_of(labelled: DataFrame, block_rows: int = 65_536) -> DataFrame:
    """Per-row silhouette with Euclidean distances, computed on distinct vectors.

    Points with the same vector share cluster and silhouette, so the kernel
    works on distinct (vector, cluster, count) rows and weighs distances by the
    count.  A small block of vectors meets large blocks of ``block_rows`` others, and
    each meeting emits one row per vector, so the results stay few beside the distances.
    """
    groups = labelled.groupBy("vec", "cluster").agg(F.count("*").alias("cnt"))
    distinct = groups.count()
    cands = groups.select(F.col("vec").alias("cvec"), F.col("cluster").alias("ccluster"), "cnt")
    q, c = block_pairs(groups.select("vec").distinct().withColumn("k", F.xxhash64("vec")),
                       cands.withColumn("ck", F.xxhash64("cvec", "ccluster")), "k", "ck",
                       block_count(distinct, min(block_rows, DEFAULT_BLOCK_ROWS)), block_count(distinct, block_rows))
    members = groups.groupBy(F.col("cluster").alias("other")).agg(F.sum("cnt").cast("double").alias("n"))
    sums = q.cogroup(c).applyInPandas(_silhouette_kernel, "vec array<double>, others array<int>, dist_sums array<double>") \
        .select("vec", F.inline(F.arrays_zip(F.col("others").alias("other"), F.col("dist_sums").alias("dist_sum")))) \
        .groupBy("vec", "other").agg(F.sum("dist_sum").alias("s")).join(members, "other")
    own = groups.select("vec", "cluster")
    joined = sums.join(own, "vec")
    per_vec = joined.groupBy("vec", "cluster").agg(
        F.max(F.when(F.col("other") == F.col("cluster"), F.col("s") / F.greatest(F.col("n") - 1, F.lit(1.0)))).alias("a"),
        F.max(F.when(F.col("other") == F.col("cluster"), F.col("n"))).alias("own_n"),
        F.min(F.when(F.col("other") != F.col("cluster"), F.col("s") / F.col("n"))).alias("b"))
    top = F.greatest("a", "b")
    sil = F.when((F.col("own_n") <= 1) | F.col("b").isNull() | (top == 0), F.lit(0.0)) \
        .otherwise((F.col("b") - F.col("a")) / top)
    scored = per_vec.select("vec", sil.alias("silhouette"))
    return labelled.join(scored, "vec").drop("vec")


def cluster_silhouette(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Silhouette of every training animal in its cluster; the overall score is their mean."""
    if model:
        labelled = spark.read.parquet(f"{model}/labels").join(spark.read.parquet(f"{model}/vectors"), "desertion_no")
    else:
        labelled = labelled_vectors(spark, root).select("desertion_no", "cluster", "vec")
    return silhouette_of(labelled).select("desertion_no", "cluster", "silhouette")


def store_model(spark: SparkSession, training: DataFrame, folder: str) -> None:
    """Fit on stored training rows and store bounds, scaled vectors, centres and labels in ``folder``."""
    bounds_of(training).write.mode("overwrite").parquet(f"{folder}/bounds")
    bounds = collect_bounds(spark.read.parquet(f"{folder}/bounds"))
    vectors = training.select("desertion_no", scaled_vector(bounds).alias("vec"))
    labelled, centres = fit_clusters(spark, vectors, folder=f"{folder}/vectors")
    centres_frame(spark, centres).write.mode("overwrite").parquet(f"{folder}/centres")
    labelled.select("desertion_no", "cluster").write.mode("overwrite").parquet(f"{folder}/labels")


def stored_centres(spark: SparkSession, folder: str) -> dict[int, list[float]]:
    rows = bounded_collect(spark.read.parquet(f"{folder}/centres"), K_CLUSTERS, "cluster centres")
    return {r["cluster"]: r["centroid"] for r in rows}


def match_animals(spark: SparkSession, animals: DataFrame, folder: str, k: int = K_NEIGHBORS) -> DataFrame:
    """Place animals with known features in a stored model, without fitting anything.

    ``vec`` is scaled with the stored bounds and may leave the unit range; ``cluster`` is
    the nearest stored one; ``neighbors`` are the ``k`` most similar stored animals.
    """
    bounds = collect_bounds(spark.read.parquet(f"{folder}/bounds"))
    vectors = animals.select("desertion_no", scaled_vector(bounds).alias("vec"))
    edges = cosine_matches(vectors, spark.read.parquet(f"{folder}/vectors"), "desertion_no", "vec", k)
    lists = neighbor_lists_of(edges.withColumnRenamed("neighbor_id", "neighbor_no"))
    return kmeans.assign(vectors, stored_centres(spark, folder)).join(lists, "desertion_no", "left") \
        .select("desertion_no", "vec", "cluster", "centroid", "neighbors")


def new_animal_matches(spark: SparkSession, root: str, trained_to: str = "20220930",
                       folder: str | None = None) -> DataFrame:
    """Clusters and similar animals of those noticed after ``trained_to``, from a model of the others.

    The model is fitted on the animals noticed up to that day (or on no known day) and
    stored in ``folder``; newcomers are answered from the stored parts alone.
    """
    folder = folder or work_path(spark, "dated_recommender")
    animals = stored_training(spark, root, f"{folder}/animals")
    late = current_notices(spark, root).where(F.col("notice_dt").cast("string") > trained_to).select("desertion_no")
    animals.join(late, "desertion_no", "left_anti").write.mode("overwrite").parquet(f"{folder}/features")
    store_model(spark, spark.read.parquet(f"{folder}/features"), folder)
    return match_animals(spark, animals.join(late, "desertion_no", "left_semi"), folder)


def build_recommender(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Build and store bounds, centres, neighbour index and features; serve from the stored parts."""
    folder = folder or work_path(spark, "recommender")
    store_model(spark, stored_training(spark, root, f"{folder}/features"), folder)
    edges = cosine_top_k(spark.read.parquet(f"{folder}/vectors"), "desertion_no", "vec", K_NEIGHBORS, folder=f"{folder}/search")
    neighbor_lists_of(edges.withColumnRenamed("neighbor_id", "neighbor_no")) \
        .write.mode("overwrite").parquet(f"{folder}/neighbours")
    labels = spark.read.parquet(f"{folder}/labels")
    lists = spark.read.parquet(f"{folder}/neighbours")
    out = labels.join(lists, "desertion_no", "left")
    return out.select("desertion_no", "cluster",
                      F.coalesce("neighbors", F.array().cast("array<string>")).alias("neighbors"))


def similar_animals_by_cluster(spark: SparkSession, root: str, k: int = K_NEIGHBORS) -> DataFrame:
    """The ``k`` most similar animals within each training animal's own cluster, as one ordered list.

    An animal that is alone in its cluster has an empty list.
    """
    folder = work_path(spark, "labelled_vectors")
    labelled_vectors(spark, root).select("desertion_no", "cluster", "vec").write.parquet(folder)
    labelled = spark.read.parquet(folder)
    lists = neighbor_lists_of(cosine_top_k(labelled, "desertion_no", "vec", k, group_col="cluster").withColumnRenamed("neighbor_id", "neighbor_no"))
    return labelled.join(lists, "desertion_no", "left").select(
        "desertion_no", "cluster", F.coalesce("neighbors", F.array().cast("array<string>")).alias("neighbors"))


# --------------------------------------------------------------------------- surveys

SURVEY_ANSWERS = {"age_weeks": "age_cd", "weight_kg": "weight_cd", "affinity": "attr_cd", "health": "health_cd"}


def survey_profile_columns(bounds: dict[str, tuple[float, float]]) -> list:
    """Stars 1..5 mapped onto each feature's bounds; age is reversed (five stars = young).

    Without training animals there are no bounds, and the columns are NULL.
    """
    cols = []
    for f in FEATURES:
        stars = F.col(SURVEY_ANSWERS[f])
        s = F.when(stars.between(1, 5), stars).otherwise(F.lit(3)).cast("double")
        lo, hi = (F.lit(x).cast("double") for x in bounds[f])
        step = (s - F.lit(1.0)) / F.lit(4.0) * (hi - lo)
        cols.append((hi - step if f == "age_weeks" else lo + step).alias(f))
    return cols


def _surveys(spark, root):
    return read_table(spark, root, "surveys", ["sv_id", "user_id", "weight_cd", "age_cd", "attr_cd", "health_cd"])


def survey_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each survey's four star answers as a preference vector in raw feature units."""
    bounds = collect_bounds(bounds_of(stored_training(spark, root)))
    return _surveys(spark, root).select("sv_id", "user_id", *survey_profile_columns(bounds))


def answered(surveys: DataFrame, animals: DataFrame, block_rows: int = 1000) -> DataFrame:
    """Every survey with every animal of its cluster (sv_id, cluster, desertion_no).

    There are far more answers than surveys and animals, and few clusters.  So each cluster's
    animals are split into blocks of about ``block_rows``, and its surveys are sent to every
    block: the answers are dealt evenly to all tasks, however large a cluster is.
    """
    tasks = int(surveys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = animals.groupBy("cluster").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    offered = animals.join(blocks, "cluster").select("cluster", "desertion_no", F.pmod(F.xxhash64("desertion_no"), "blocks").alias("block"))
    asked = surveys.join(blocks, "cluster").select("cluster", "sv_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    keys = ["cluster", "block"]
    return asked.repartition(tasks, *keys).join(offered.repartition(tasks, *keys), keys).select("sv_id", "cluster", "desertion_no")


def survey_recommendations(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Every training animal of the cluster nearest to each survey's scaled preference vector."""
    if model:
        bounds, centres = collect_bounds(spark.read.parquet(f"{model}/bounds")), stored_centres(spark, model)
        labelled = spark.read.parquet(f"{model}/labels")
    else:
        vectors, bounds = _scaled(spark, root)
        labelled, centres = fit_clusters(spark, vectors)
    profiles = _surveys(spark, root).select("sv_id", *survey_profile_columns(bounds))
    scaled = profiles.select("sv_id", scaled_vector(bounds, {f: F.col(f) for f in FEATURES}).alias("vec"))
    nearest = scaled.select("sv_id", kmeans.nearest_centre(F.col("vec"), centres).cast("int").alias("cluster"))
    return answered(nearest, labelled)
