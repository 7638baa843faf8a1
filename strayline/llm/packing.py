"""Best-fit packing of tokenised documents into fixed-length training sequences.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths, which is what block-diagonal attention costs).  Pieces
are placed in descending length, each into the open sequence whose weighted
residual vector is smallest after the placement, or has the largest weighted dot
product with the piece, among those that can still take it under every capacity.

Pieces of one length are interchangeable, so the placement is planned on the
histogram of lengths.  The histogram has at most ``capacity`` rows whatever the
size of the corpus; sequences with the same contents are planned as one run.
Tasks then look up where the n-th piece of each length belongs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext
from tokenizers import AddedToken, Tokenizer

from strayline.llm.tables import read_table, stored

TOGETHER = 4_000_000  # bytes of text whose words are looked up in one go


class WordEncoder:
    """Token ids of texts, word by word, with a bounded cache of encoded words.

    It is for tokenizers that drop white space, where a text's ids are those of
    its words in order.  ``memory`` is a dictionary with the tokenizer's JSON; the
    encoder keeps the parsed tokenizer and the encoded words there.  As a Python
    worker's copy of a broadcast dictionary outlives its tasks, a worker parses the
    tokenizer once and encodes a frequent word once.

    At most about ``max_words`` words are kept, in two halves.  When the recent half
    is full it becomes the older one, whose words are forgotten unless they recur.
    """

    def __init__(self, memory: dict, end_id: int, max_words: int = 1_000_000):
        self.end, self.max_words = np.array([end_id], "<u4").tobytes(), max_words
        self.memory = memory
        if "tokenizer" not in memory:
            tokenizer = Tokenizer.from_str(memory["json"])
            # A line break is in no word.  As a token of its own it shows where a word's ids end.
            tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
            memory |= {"tokenizer": tokenizer, "recent": {}, "older": {}}
        self.tokenizer = memory["tokenizer"]
        self.line_break = self.tokenizer.token_to_id("\n")

    def learn(self, words: list[str]) -> Iterator[bytes]:
        """Encode new words in one call and split the ids at the line breaks between them."""
        encoded, = self.tokenizer.encode_batch_fast(["\n".join(words)], add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4")
        ends = 4 * np.append(np.flatnonzero(ids == self.line_break), len(ids))
        packed, begin = ids.tobytes(), 0
        for end in ends.tolist():
            yield packed[begin:end]
            begin = end + 4

    def ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of different words."""
        if len(self.memory["recent"]) > self.max_words // 2:
            self.memory |= {"recent": {}, "older": self.memory["recent"]}
        recent, older = self.memory["recent"], self.memory["older"]
        missing = [w for w in words if w not in recent]
        recent.update((w, older[w]) for w in missing if w in older)
        new = [w for w in missing if w not in older]
        if new:
            recent.update(zip(new, self.learn(new), strict=True))
        return [recent[w] for w in words]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids followed by the end id, as little-endian 32-bit numbers."""
        step = max(1, len(texts) * TOGETHER // max(1, texts.nbytes))
        for k in range(0, len(texts), step):
            split = pc.ascii_split_whitespace(pc.fill_null(texts[k:k + step], ""))
            words = split.flatten().dictionary_encode()
            ids = pa.array(self.ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
            joined = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids.take(words.indices)), pa.scalar(b"", pa.large_binary()))
            for own in joined:
                yield own.as_py() + self.end


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut documents into pieces of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``.  A document is its token ids and one
    end id; only longer ones are cut.  A null or empty text is the end id alone.
    Returns doc_id, piece, start, length, ids (little-endian 32-bit numbers), and
    part and place: the task that cut the piece and the piece's number among that
    task's pieces of the same length.  Store the result before using the last two.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        memory = docs.sparkSession.sparkContext.broadcast({"json": file.read()})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(memory.value, end_id)
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for row, ids in enumerate(encoder.encode(batch["text"])):
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    own = ids[4 * start:4 * (start + capacity)]
                    length = len(own) // 4
                    rows.append((row, piece, start, length, own, part, seen[length]))
                    seen[length] += 1
            if rows:
                row, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row)), *map(pa.array, columns, kinds)], names)

    names = ["doc_id", "piece", "start", "length", "ids", "part", "place"]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary, part long, place long")


def plan_sequences(counts: dict[int, int], capacity: int = 2048, max_docs: int | None = None,
                   max_cost: int | None = None, weights: tuple[float, float, float] = (1.0, 0.1, 0.1),
                   choose: str = "norm") -> pd.DataFrame:
    """Place ``counts[length]`` pieces of every length; return runs of placements.

    A run says: pieces number ``first`` to ``first + pieces - 1`` of this length go,
    ``per_sequence`` to a sequence, into sequences from ``sequence`` on, at ``offset``.
    By default no more documents or attention cost are allowed than the token
    capacity implies, so that tokens alone decide how many sequences there are.
    ``choose``: 'norm' or 'dot'.
    """
    limits = np.array([capacity, max_docs or capacity, max_cost or capacity * capacity], np.int64)
    scale = np.asarray(weights, float) / limits.astype(float) ** 2
    free = np.zeros((0, 3), np.int64)  # residual capacities of a group of equal sequences
    first_of, size_of = np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs, made = [], 0
    for length in sorted((n for n, c in counts.items() if c), reverse=True):
        need, left, done = np.array([length, 1, length * length], np.int64), int(counts[length]), 0
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens exceeds a sequence's capacities")
        while left:
            fits = np.flatnonzero((free >= need).all(axis=1))
            if len(fits):
                rest = free[fits]
                rank = -(rest * need) @ scale if choose == "dot" else ((rest - need) ** 2) @ scale
                at = fits[np.argmin(rank)]
            else:
                at = len(free)
                new = -(-left // int((limits // need).min()))
                free, first_of, size_of = np.vstack([free, limits]), np.append(first_of, made), np.append(size_of, new)
                made += new
            each = int((free[at] // need).min()) if not len(fits) or choose == "dot" else 1
            each = min(each, left)
            whole = min(int(size_of[at]), left // each)
            runs.append((length, done, whole * each, each, first_of[at], capacity - free[at][0]))
            if whole < size_of[at]:  # the others of the group stay as they were
                free, first_of, size_of = np.vstack([free, free[at]]), np.append(first_of, first_of[at] + whole), np.append(size_of, size_of[at] - whole)
            free[at], size_of[at] = free[at] - each * need, whole
            done, left = done + whole * each, left - whole * each
        alive = free[:, 0] > 0
        free, first_of, size_of = free[alive], first_of[alive], size_of[alive]
    return pd.DataFrame(runs, columns=["length", "first", "pieces", "per_sequence", "sequence", "offset"]).astype("int64")


def pack(pieces: DataFrame, capacity: int = 2048, **limits) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of ``token_pieces``.

    Sequences are gapless: a piece starts where the one before it ends.  Repeated
    rows are packed as often as they occur; an empty table stays empty.
    """
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("here"))
    before = by_part.withColumn("before", F.sum("here").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).drop("here")
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("here").alias("n")).collect()}
    plan = plan_sequences(counts, capacity, **limits)
    by_length = {n: run.to_dict("series") for n, run in plan.groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        lengths, numbers = length.to_numpy(), number.to_numpy()
        for n in np.unique(lengths):
            rows, run = np.flatnonzero(lengths == n), by_length[n]
            at = np.searchsorted(run["first"].to_numpy(), numbers[rows], side="right") - 1
            begin, each, sequence, offset = (run[c].to_numpy()[at] for c in ("first", "per_sequence", "sequence", "offset"))
            nth = numbers[rows] - begin
            out[rows, 0], out[rows, 1] = sequence + nth // each, offset + nth % each * n
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    number = F.col("place") + F.coalesce("before", F.lit(0))
    return (pieces.join(before, ["part", "length"])
            .withColumn("at", placed("length", number))
            .select(*[c for c in pieces.columns if c not in ("part", "place")], "at.sequence_id", "at.offset"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens.

    The token ids are reported by their checksum.  The tokenizer file defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, folder, "documents", "doc_id", "text"), tokenizer_file)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
