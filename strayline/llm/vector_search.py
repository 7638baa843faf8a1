"""Exact top-k search by inner product over norm-sorted, rotated vectors.

Vectors are visited in order of descending length.  The singular vectors of the
whole table rotate them so that the first coordinates carry most of a product; with
the products of these first coordinates and the lengths of the rest, the
Cauchy-Schwarz inequality bounds every score from above.  Once the length of the
next vectors, or such a bound, is below a query's k-th best score, they are skipped.
Survivors are scored in whole numbers, so results are exact, ties included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strayline.llm.tables import read_table

QUERY_BLOCK, VECTOR_BLOCK, STEP, HEAD = 2_000, 20_000, 2_048, 16


def matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Integer vectors as a matrix; shorter ones end in zeros."""
    out = np.zeros((len(rows), width), np.int64)
    for k, row in enumerate(rows):
        out[k, :len(row)] = row
    return out


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the table, most important first, from its width x width moments."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            own = matrix(batch["vector"], width).astype(float)
            total += own.T @ own
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    cells = vectors.mapInPandas(moments, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    whole = np.zeros((width, width))
    for cell in cells:
        whole[cell["i"], cell["j"]] = cell["value"]
    return np.linalg.eigh(whole)[1][:, ::-1]


def best_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, turn: np.ndarray, k: int) -> pd.DataFrame:
    """The k best products of every query within one block of whole-number vectors (columns row, id, score)."""
    order = np.lexsort((ids, -np.linalg.norm(vectors.astype(float), axis=1)))
    vectors, ids = vectors[order], ids[order]
    lengths, query_lengths = np.linalg.norm(vectors.astype(float), axis=1), np.linalg.norm(queries.astype(float), axis=1)
    head, query_head = vectors @ turn[:, :HEAD], queries @ turn[:, :HEAD]
    rest = np.sqrt(np.maximum(lengths ** 2 - (head ** 2).sum(axis=1), 0))
    query_rest = np.sqrt(np.maximum(query_lengths ** 2 - (query_head ** 2).sum(axis=1), 0))
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
    least = np.full(len(queries), -np.inf)
    for start in range(0, len(vectors), STEP):
        part = slice(start, start + STEP)
        # The margin covers the rounding of bounds; scores are whole numbers, and ties may still win by their id.
        margin = 0.5 + 1e-12 * query_lengths * lengths[start]
        alive = np.flatnonzero(query_lengths * lengths[start] >= least - margin)
        if not len(alive):
            break
        bound = query_head[alive] @ head[part].T + query_rest[alive, None] * rest[part]
        for q, maybe in zip(alive, bound >= (least - margin)[alive, None]):
            at = np.flatnonzero(maybe & (ids[part] != query_ids[q])) + start
            if not len(at):
                continue
            scores = np.append(best[q][0], vectors[at] @ queries[q])
            names = np.append(best[q][1], ids[at])
            top = np.lexsort((names, -scores))[:k]
            best[q] = scores[top], names[top]
            if len(top) == k:
                least[q] = scores[top[-1]]
    return pd.DataFrame({"row": np.repeat(np.arange(len(queries)), [len(s) for s, _ in best]),
                         "vec_id": np.concatenate([n for _, n in best]), "score": np.concatenate([s for s, _ in best])})


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, ties to the smaller id.

    Both tables need ``vec_id`` (long, not null) and ``vector`` (array of whole numbers).
    Rows with the query's own id are no candidates.  A repeated query is answered once;
    repeated vectors count as often as they occur.  Shorter vectors end in zeros.
    Returns query_id, rank (from 1), vec_id, score.
    """
    vectors, queries = vectors.select("vec_id", "vector"), queries.select("vec_id", "vector").distinct()
    sizes = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width, asked = max(1, sizes[1] or 1), queries.count()
    blocks, query_blocks = -(-sizes[0] // VECTOR_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1
    turn = rotation(vectors, width)
    deal = lambda salt, n: F.pmod(F.xxhash64("vec_id", "vector", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked_of = queries.select("*", deal(1, query_blocks).alias("q"), every(blocks).alias("v"))
    offered = vectors.select("*", deal(2, blocks).alias("v"), every(query_blocks).alias("q"))

    def search(ask: pd.DataFrame, offer: pd.DataFrame) -> pd.DataFrame:
        if not len(ask) or not len(offer):
            return pd.DataFrame({"query_id": [], "query_key": [], "vec_id": [], "score": []})
        found = best_products(matrix(ask["vector"], width), ask["vec_id"].to_numpy(), matrix(offer["vector"], width), offer["vec_id"].to_numpy(), turn, k)
        rows = found.pop("row").to_numpy()
        return found.assign(query_id=ask["vec_id"].to_numpy()[rows], query_key=ask["key"].to_numpy()[rows])

    found = (asked_of.withColumn("key", F.xxhash64("vector")).groupBy("q", "v").cogroup(offered.groupBy("q", "v"))
             .applyInPandas(search, "query_id long, query_key long, vec_id long, score long"))
    ranked = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(table: DataFrame, scale: int = 64) -> DataFrame:
    """``embedding`` as whole numbers floor(scale * x); rows with a null id or a null or non-finite component go."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (table.where(F.col("vec_id").isNotNull() & F.forall("embedding", finite))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every embedding whose id is divisible by 20."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings", "vec_id", "embedding"))
    return top_products(vectors, vectors.where("vec_id % 20 = 0"))
