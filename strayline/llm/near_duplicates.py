"""Near-duplicate documents: fast similarity sketches, banding, exact verification.

1. Every text becomes its set of word shingles; equal sets are one node from then on,
   so thousands of exact copies cost as much as one document.
2. A fast similarity sketch of each set is cut into bands.  Sets that share a band
   are compared by their sketches; those that may reach the similarity are grouped.
3. Within these groups the full sets are compared; only confirmed links count.

Large buckets and groups are dealt out as pairs of blocks, so no task holds more than
two blocks, and a task reports a spanning forest of the links it found, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strayline.llm.components import connected_components
from strayline.llm.shingles import WordHashes, mix, shingle_set, sketch
from strayline.llm.tables import read_table, stored, whole_runs

BANDS, ROWS = 30, 5  # a pair at similarity 0.8 shares no band once in 150,000 times, at 0.85 once in 40 million
BLOCK_SKETCHES, BLOCK_SETS = 500, 64


class Forest:
    """Union-find over the rows of one task."""

    def __init__(self, size: int):
        self.root = list(range(size))

    def find(self, k: int) -> int:
        while self.root[k] != k:
            self.root[k] = k = self.root[self.root[k]]
        return k

    def join(self, a: int, b: int) -> bool:
        a, b = self.find(a), self.find(b)
        self.root[max(a, b)] = min(a, b)
        return a != b


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """For each row of ``docs``: doc_id, n_shingles, set_key, sketch and bands (null for empty sets)."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = shingle_set(hashes.of(text), words)
                if not len(own):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                drawn = sketch(own, BANDS * ROWS)
                bands = np.arange(BANDS, dtype=np.uint64)
                for row in drawn.reshape(BANDS, ROWS).T:
                    bands = mix(bands ^ row)
                rows.append((doc_id, len(own), xxhash.xxh3_128_digest(own.tobytes()), drawn.astype(np.uint8).tobytes(), bands.astype(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "sketch", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select(F.col("doc_id").cast("string"), "text")
            .mapInPandas(sign, "doc_id string, n_shingles long, set_key binary, sketch binary, bands array<long>")
            .withColumn("doc_id", F.col("doc_id").cast(kind)))


def dealt(rows: DataFrame, key: str, member: str, count: str, block: int) -> DataFrame:
    """Deal a key's rows into blocks and repeat each for every pair of blocks it is in (columns i, j)."""
    blocks = F.ceil(F.col(count) / block).cast("int")
    own = F.pmod(F.xxhash64(member, key), blocks).cast("int")
    return (rows.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("own", "other"))


def sketch_links(rows: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) that connect the sets of each bucket whose sketches agree in ``least`` of the coordinates."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows arrive sorted by bucket: the d-th pass compares each row with the d-th one after it.
        for rows, runs in whole_runs(batches, "band", "i", "j"):
            drawn = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
            keys, forest, found = rows["set_key"].to_numpy(), Forest(len(rows)), []
            for d in range(1, np.bincount(runs).max()):
                first = np.flatnonzero(runs[d:] == runs[:-d])
                close = np.concatenate([(drawn[p] == drawn[p + d]).mean(axis=1) >= least for p in np.array_split(first, len(first) // 4096 + 1)])
                found += [(keys[a], keys[a + d]) for a in first[close].tolist() if forest.join(a, a + d)]
            yield pd.DataFrame(found, columns=["a", "b"])

    return (rows.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
            .mapInPandas(compare, "a binary, b binary"))


def intersections(sets: list[np.ndarray], width: int = 16_384) -> np.ndarray:
    """How many elements each two of a few sorted sets share."""
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, kept = np.repeat(np.arange(len(sets)), [len(x) for x in sets]), count[column] > 1
    owner, column = owner[kept], (np.cumsum(count > 1) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column, total = owner[order], column[order], np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, column[-1] + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[part], column[part] - start] = 1
        total += held @ held.T
    return total


def set_links(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) that connect the sets of each two blocks with at least this Jaccard similarity."""
    percent = round(100 * similarity)

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        keys, sets = group["set_key"].to_numpy(), [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        both, sizes, forest = intersections(sets), np.array([len(x) for x in sets]), Forest(len(sets))
        linked = np.argwhere(np.triu(100 * both >= percent * (sizes[:, None] + sizes - both), 1))
        return pd.DataFrame([(keys[x], keys[y]) for x, y in linked.tolist() if forest.join(x, y)], columns=["a", "b"])

    return members.groupBy("component", "i", "j").applyInPandas(verify, "a binary, b binary")


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents that links of at least ``similarity`` connect.

    ``docs`` needs ``doc_id`` and ``text``.  Words are runs without ASCII white space,
    with A-Z lower-cased; the similarity is the Jaccard similarity of the sets of
    shingles of ``words`` words.  A shorter text is one shingle.  Null and blank texts
    are linked with nothing.  Returns a row for each row of ``docs``: doc_id,
    n_shingles and component_id, the least doc_id of the group.  Rows that repeat an
    id each keep their own text's group; null ids are passed over as a group's name.
    """
    signed = stored(signatures(docs, words), "signatures")
    sets = stored(signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "sets")

    banded = sets.select("set_key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    rows = dealt(banded.join(shared, "band"), "band", "set_key", "n", BLOCK_SKETCHES)
    slack = 5.5 * math.sqrt(similarity * (1 - similarity) / (BANDS * ROWS))
    rows = rows.select("band", "i", "j", "set_key").join(sets.select("set_key", "sketch"), "set_key")
    groups = stored(connected_components(sketch_links(rows, similarity - slack)), "groups")

    def whole_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            batch["shingles"] = [shingle_set(hashes.of(text), words).tobytes() for text in batch.pop("text")]
            yield batch[[xxhash.xxh3_128_digest(own) == key for own, key in zip(batch["shingles"], batch["set_key"])]]

    # One document stands for each set; as ids may repeat or be null, its text must have the set's key.
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    chosen = (sets.select("set_key", F.col("doc_id").alias("id")).join(groups.withColumnRenamed("node", "set_key"), "set_key")
              .join(sizes, "component"))
    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id").eqNullSafe(F.col("id")))
    members = texts.select("set_key", "component", "n", "text").mapInPandas(
        whole_sets, "set_key binary, component binary, n long, shingles binary")
    links = connected_components(set_links(dealt(members, "component", "set_key", "n", BLOCK_SETS), similarity))

    grouped = sets.select("set_key", "doc_id").join(links.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "set_key", "doc_id", F.coalesce("component", "set_key").alias("component"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(least, "component").select("set_key", "component_id")
    return signed.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate group: shingles of three words, similarity 0.85; the least id is kept."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return near_duplicates(docs, words=3, similarity=0.85).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
