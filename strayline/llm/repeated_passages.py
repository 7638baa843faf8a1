"""Removal of long byte strings that occur more than once, by blockwise suffix sorting.

A string of ``length`` bytes is the beginning of a suffix, and equal ones lie side by side
in sorted order.  Sorting all suffixes at once would take many times the space of the texts,
so it is done as follows.

1. A difference cover is a set of remainders whose differences give every remainder.  The
   suffixes that start at these remainders (a seventh of all) are sorted first, by strings a
   little shorter than ``length``.  Wherever two equal strings of ``length`` bytes start,
   each has a cover suffix at the same distance behind its start, and those two tie.
2. Only suffixes just before a tied cover suffix can have a long tie themselves.  They are
   sorted one range of buckets at a time, which bounds the space that sorting takes.

Strings are compared by 64-bit fingerprints, so a chance match among n sorted strings has
odds of n^2 / 2^65.  Texts travel in blocks and stay in place: only fingerprints are
shuffled, and one bit for each comes back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from strayline.llm.shingles import mix
from strayline.llm.tables import read_table, short_lived_shuffles, stored
from strayline.session import work_path

MODULUS, COVER = 57, (0, 1, 3, 13, 32, 36, 43, 52)  # differences of the cover give all remainders
BASE = 0x9E3779B97F4A7C15
CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))  # one number for each byte value


@lru_cache(maxsize=4)
def powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Block:
    """The texts of one block, end to end, with fingerprints of any substring."""

    def __init__(self, text: bytes, ends: bytes, length: int):
        self.length, self.ends = length, np.frombuffer(ends, np.int64)
        self.begins = np.append(0, self.ends[:-1])
        size = 1 << max(16, len(text).bit_length())  # few sizes, so that powers are remembered
        self.back = powers(pow(BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(CODES[np.frombuffer(text, np.uint8)] * powers(BASE, size)[:len(text)], out=self.sums[1:])

    def prints(self, starts: np.ndarray, size: int) -> np.ndarray:
        return mix((self.sums[starts + size] - self.sums[starts]) * self.back[starts])

    def cover(self) -> np.ndarray:
        """Starts of the cover suffixes that are long enough to be compared."""
        size = self.length - MODULUS + 1
        chosen = np.zeros(len(self.sums) + MODULUS, bool)
        for begin, end in zip(self.begins, self.ends):
            for remainder in COVER:
                chosen[begin + remainder:max(begin, end - size + 1):MODULUS] = True
        return np.flatnonzero(chosen)

    def before(self, tied: np.ndarray) -> np.ndarray:
        """Starts of whole strings that have a tied cover suffix less than ``MODULUS`` bytes behind their start."""
        change = np.zeros(len(self.sums) + 1, np.int32)
        text = np.searchsorted(self.ends, tied, side="right")
        np.add.at(change, np.maximum(tied - MODULUS + 1, self.begins[text]), 1)
        change[tied + 1] -= 1
        starts = np.flatnonzero(np.cumsum(change))
        return starts[starts + self.length <= self.ends[np.searchsorted(self.ends, starts, side="right")]]


def offered(prints: np.ndarray) -> np.ndarray:
    """What a block sends to be sorted: each fingerprint once, or twice if it repeats within the block."""
    values, counts = np.unique(prints, return_counts=True)
    return np.sort(np.append(values, values[counts > 1]))


def bounds(buckets: int) -> np.ndarray:
    """Least fingerprint of every bucket after the first."""
    return np.array([-(-(k << 64) // buckets) for k in range(1, buckets)], np.uint64)


def tied(prints: np.ndarray, flags: np.ndarray | None) -> np.ndarray:
    """Which of a block's fingerprints occur more than once anywhere, by the flags that came back for what it sent."""
    if flags is None or not flags.any():
        return np.zeros(len(prints), bool)
    found = np.unique(offered(prints)[flags])
    return found[np.minimum(np.searchsorted(found, prints), len(found) - 1)] == prints


def flags_of(marks: np.ndarray | None) -> dict[int, np.ndarray]:
    """The flags of every step, in the order in which fingerprints were sent."""
    steps: dict[int, list] = {}
    for mark in [] if marks is None else marks:
        steps.setdefault(mark["step"], []).append(np.unpackbits(np.frombuffer(mark["flags"], np.uint8), count=mark["sent"]).astype(bool))
    return {step: np.concatenate(own) for step, own in steps.items()}


def in_blocks(docs: DataFrame, size: int) -> DataFrame:
    """Join texts end to end into blocks of about ``size`` bytes (block, ids, ends, text)."""

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, ids, texts, total = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id)
                texts.append(text or b"")
                total += len(texts[-1])
                if total >= size or len(ids) >= 20_000:
                    yield whole(number, ids, texts)
                    number, ids, texts, total = number + 1, [], [], 0
        if ids:
            yield whole(number, ids, texts)

    def whole(number: int, ids: list, texts: list[bytes]) -> pd.DataFrame:
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64).tobytes()
        return pd.DataFrame({"block": [number], "ids": [ids], "ends": [ends], "text": [b"".join(texts)]})

    return (docs.select(F.col("doc_id").cast("string"), F.col("text").cast("binary"))
            .mapInPandas(join, "block long, ids array<string>, ends binary, text binary"))


def kept_in_place(df: DataFrame, key: str) -> DataFrame:
    """Store ``df`` bucketed by ``key``, so that joins on it move only the other side."""
    spark, path = df.sparkSession, work_path(df.sparkSession, "blocks")
    name = "blocks_" + path.split("/")[-2]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").option("compression", "zstd").option("path", path).bucketBy(buckets, key).saveAsTable(name)
    table = spark.table(name)
    table.schema  # resolve the table before its name goes; the files stay
    spark.sql(f"DROP TABLE {name}")
    return table


def without_repeats(docs: DataFrame, length: int = 200, ranges: int = 4, block_bytes: int = 4_000_000, bucket_bytes: int = 64_000_000) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    ``docs`` needs ``doc_id`` and ``text``; other columns are dropped.  Texts are UTF-8 bytes, a null one is
    empty; strings never cross texts; overlapping repeats count; repeated rows are repeats of each other.
    Null and repeated ids are kept as they are.  ``ranges`` is the number of parts in which suffixes are sorted.
    Returns doc_id, n_bytes, spans (what was removed, as start and end in the text) and kept (the other bytes).
    """
    if length < 2 * MODULUS:
        raise ValueError(f"strings must have {2 * MODULUS} bytes or more")
    spark = docs.sparkSession
    blocks = kept_in_place(in_blocks(docs, block_bytes), "block")
    sizes = blocks.select(F.length("text").alias("n")).agg(F.sum("n")).first()[0] or 0
    parts = max(2 * spark.sparkContext.defaultParallelism, -(-sizes // bucket_bytes))

    def taking_part(block: Block, flags: dict, step: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes and their fingerprints: the cover in step 0, one range of the others in each later step, all others without a step."""
        starts = block.cover()
        prints = block.prints(starts, length - MODULUS + 1) & ~np.uint64(0xFFFF)  # 48 bits are enough to rule suffixes out
        if step == 0:
            return starts, prints
        starts = block.before(starts[tied(prints, flags.get(0))])
        prints = block.prints(starts, length)
        own = slice(None) if step is None else np.searchsorted(bounds(ranges), prints, side="right") == step - 1
        return starts[own], prints[own]

    def send(step: int):
        width = 6 if step == 0 else 8

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            limits = bounds(parts if step == 0 else parts * ranges)
            for batch in batches:
                for number, text, ends, marks in zip(batch["block"], batch["text"], batch["ends"], batch["marks"]):
                    sent = offered(taking_part(Block(text, ends, length), flags_of(marks), step)[1])
                    rows = [(number, part, own.view(np.uint8).reshape(-1, 8)[:, 8 - width:].tobytes())
                            for part, own in enumerate(np.split(sent, np.searchsorted(sent, limits))) if len(own)]
                    yield pd.DataFrame(rows, columns=["block", "part", "prints"])
        return run

    def ties(width: int):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            sent = [len(p) // width for p in group["prints"]]
            values = np.zeros((sum(sent), 8), np.uint8)
            values[:, 8 - width:] = np.frombuffer(b"".join(group["prints"]), np.uint8).reshape(-1, width)
            values = values.view(np.uint64).ravel()
            order = np.argsort(values, kind="stable")
            equal = np.diff(values[order]) == 0
            flags = np.zeros(len(values), bool)
            flags[order] = np.append(equal, False) | np.append(False, equal)
            cut = np.split(flags, np.cumsum(sent)[:-1])
            return pd.DataFrame({"block": group["block"], "part": group["part"], "sent": sent, "flags": [np.packbits(f).tobytes() for f in cut]})
        return run

    def marked(marks: DataFrame | None) -> DataFrame:
        if marks is None:
            return blocks.withColumn("marks", F.lit(None).cast("array<struct<step:int,part:int,sent:int,flags:binary>>"))
        own = marks.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("step", "part", "sent", "flags"))).alias("marks"))
        return blocks.join(own, "block", "left")

    marks = None
    with short_lived_shuffles(spark):
        for step in range(ranges + 1):
            known = marks and marks.where("step = 0")  # a range of suffixes needs the cover's ties alone
            sent = marked(known).select("block", "text", "ends", "marks").mapInPandas(send(step), "block long, part int, prints binary")
            found = sent.groupBy("part").applyInPandas(ties(6 if step == 0 else 8), "block long, part int, sent int, flags binary")
            found = stored(found.select("block", F.lit(step).alias("step"), "part", "sent", "flags"), "ties")
            marks = found if marks is None else marks.union(found)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, text, ends, marks in zip(batch["ids"], batch["text"], batch["ends"], batch["marks"]):
                block = Block(text, ends, length)
                change = np.zeros(len(text) + 1, np.int32)
                flags = flags_of(marks)
                starts, prints = taking_part(block, flags)
                repeated = starts[tied(prints, np.concatenate([np.zeros(0, bool)] + [flags[k] for k in sorted(flags) if k]))]
                change[repeated] += 1
                change[repeated + length] -= 1
                gone = np.cumsum(change)[:-1] > 0
                rows = []
                for doc_id, begin, end in zip(ids, block.begins, block.ends):
                    own = gone[begin:end]
                    edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2)
                    kept = np.frombuffer(text, np.uint8)[begin:end][~own].tobytes() if len(edges) else text[begin:end]
                    rows.append((doc_id, end - begin, [{"start": a, "end": b} for a, b in edges.tolist()], kept))
                yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    # Ids travel as text so that nulls survive the trip through pandas.
    return (marked(marks).select("ids", "text", "ends", "marks")
            .mapInPandas(cut, "doc_id string, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
            .withColumn("doc_id", F.col("doc_id").cast(kind)))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once, as a digest."""
    left = without_repeats(read_table(spark, folder, "documents", "doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
