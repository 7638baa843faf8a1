"""A class-based n-gram language model that scores every document of a corpus.

Every word of the corpus has a class.  Classes are found by exchange: each sweep moves
every word to the class that raises the mutual information of neighbouring classes
most, given how often the word follows each class.  A word's probability is that of its
class after the class of the word directly before it, times the word's share of its
class, mixed with its plain frequency.  Words that training never saw share the
probability that words seen once have after that class.

Texts are kept as numbers into the word list of their chunk, a run of documents of one
task.  A sweep counts in the chunks, shuffles the counts by buckets of words, and sends
each word's new class back to the chunks that hold it.  Only sums by pairs of classes reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from strayline.llm.tables import fold, read_table, short_lived_shuffles
from strayline.session import work_path

CHUNK_TOKENS = 2_000_000
BUCKET_WORDS = 250_000  # words of all chunks to a bucket, on average
CLASSES, SWEEPS = 128, 4  # at most 255 classes
MIXED = 0.1  # weight of a word's plain frequency
CHUNK = ("chunk long, doc_ids array<string>, held_out array<boolean>, sizes array<int>, numbers binary, "
         "hashes binary, counts binary, classes binary, new_words long")


class WordNumbers(dict):
    """Numbers words in order of appearance; the empty word stands for a text's end."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def numbered(docs: DataFrame, classes: int = CLASSES) -> DataFrame:
    """One row per chunk of ``docs`` (doc_id, text, held_out).

    It holds the texts as word numbers, and for each word its hash, its training tokens
    in the corpus (0 as long as they are not counted) and its class, at first drawn by hash.
    ``new_words`` adds up to the distinct training words over all chunks, once they are counted.
    """

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = TaskContext.get().partitionId() << 32
        words, ids, held, texts, tokens = WordNumbers(), [], [], [], 0

        def row() -> pd.DataFrame:
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            return pd.DataFrame({"chunk": [chunk], "doc_ids": [ids], "held_out": [held], "sizes": [[len(t) for t in texts]],
                                 "numbers": [zstandard.compress(np.concatenate(texts).tobytes(), 1)], "hashes": [hashes.tobytes()],
                                 "counts": [np.zeros(len(words), np.int64).tobytes()], "classes": [(hashes % classes).astype(np.uint8).tobytes()], "new_words": 0})

        for batch in batches:
            for doc_id, text, out in zip(batch["doc_id"], batch["text"], batch["held_out"]):
                own = (text or "").encode("utf-8").lower().split() + [b""]
                texts.append(np.fromiter(map(words.__getitem__, own), np.int32, len(own)))
                ids.append(doc_id)
                held.append(out)
                tokens += len(own)
                if tokens >= CHUNK_TOKENS:
                    yield row()
                    chunk, words, ids, held, texts, tokens = chunk + 1, WordNumbers(), [], [], [], 0
        if texts:
            yield row()

    return docs.select(F.col("doc_id").cast("string"), "text", "held_out").mapInPandas(number, CHUNK)


def opened(row: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's tokens for training and, for each of its words, hash (signed), count and class."""
    train = np.repeat(~np.asarray(row["held_out"], bool), np.asarray(row["sizes"], np.int64))
    return (np.frombuffer(zstandard.decompress(row["numbers"]), np.int32)[train], np.frombuffer(row["hashes"], np.int64),
            np.frombuffer(row["counts"], np.int64), np.frombuffer(row["classes"], np.uint8).astype(np.int64))


def before(values: np.ndarray) -> np.ndarray:
    """For each token the value of the one before it; before a text stands an end, as the last token is."""
    return np.roll(values, 1)


def transitions(chunks: DataFrame, classes: int = CLASSES) -> np.ndarray:
    """Training tokens by the class before them and their own, as [kind, before, own].

    Kind 1 counts only tokens of words seen once.  The last row of ``before`` holds
    what follows words seen once, whatever their class.
    """
    shape = (2, classes + 1, classes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            for _, row in batch.iterrows():
                tokens, _, counts, kinds = opened(row)
                own, once = kinds[tokens], counts[tokens] == 1
                cells = before(own) * classes + own
                total[0, :-1] += np.bincount(cells, minlength=classes ** 2).reshape(classes, classes)
                total[1, :-1] += np.bincount(cells[once], minlength=classes ** 2).reshape(classes, classes)
                after = before(once)
                total[0, -1] += np.bincount(own[after], minlength=classes)
                total[1, -1] += np.bincount(own[after & once], minlength=classes)
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total.ravel()[cells]})

    out = np.zeros(shape)
    for r in chunks.drop("doc_ids").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        out.flat[r["cell"]] = r["n"]
    return out


def dealt(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Each word's bucket, and the order that lists a chunk's words bucket by bucket."""
    bucket = (hashes.view(np.uint64) >> np.uint64(32)) % np.uint64(buckets)
    return bucket, np.argsort(bucket, kind="stable")


def followed(chunks: DataFrame, buckets: int, classes: int = CLASSES) -> DataFrame:
    """How often each word of a chunk follows each class in training texts.

    One row for each chunk and bucket of words: hashes and classes of its words, how many
    classes each follows, these classes, and how often.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                tokens, hashes, _, kinds = opened(row)
                bucket, order = dealt(hashes, buckets)
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                cells, n = np.unique(place[tokens] * classes + before(kinds[tokens]), return_counts=True)
                sizes = np.bincount(cells // classes, minlength=len(order))
                names, first = np.unique(bucket[order], return_index=True)
                ends = np.append(0, np.cumsum(sizes))[np.append(first, len(order))[1:]]
                by_word = lambda x, kind: [part.tobytes() for part in np.split(x.astype(kind), first[1:])]
                by_cell = lambda x, kind: [part.tobytes() for part in np.split(x.astype(kind), ends[:-1])]
                yield pd.DataFrame({"bucket": names.astype(np.int64), "chunk": row["chunk"], "words": by_word(hashes[order], np.int64),
                                    "classes": by_word(kinds[order], np.uint8), "sizes": by_word(sizes, np.uint8),
                                    "histories": by_cell(cells % classes, np.uint8), "n": by_cell(n, np.int32)})

    return chunks.drop("doc_ids").mapInPandas(count, "bucket long, chunk long, words binary, classes binary, sizes binary, histories binary, n binary")


def entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def growth(table: np.ndarray, at: np.ndarray, n: np.ndarray, common: int = 10) -> np.ndarray:
    """What the rows ``at`` of a table of counts gain in x log x when all their cells grow by ``n``.

    Most words are rare, so the gains of growing by less than ``common`` are worked out once.
    """
    few = np.stack([entropy(table + k) - entropy(table) for k in range(common)])
    out, many = few[np.minimum(n, common - 1), at], np.flatnonzero(n >= common)
    out[many] = entropy(table[at[many]] + n[many, None]) - entropy(table[at[many]])
    return out


def best_classes(words: np.ndarray, history: np.ndarray, n: np.ndarray, own: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class to which the exchange moves each word.

    Word ``words[i]`` follows class ``history[i]`` ``n[i]`` times, listed by word; ``own``:
    the words' classes; ``table[h, c]``: how often class c follows class h, these words
    included.  A word that follows nothing stays.
    """
    best, size = own.copy(), table.sum(axis=0)
    if not len(words):
        return best
    at = own[words]
    # What each class gains by the word; its own class is compared as if the word had left it.
    part = growth(table, history, n)
    part[np.arange(len(n)), at] = entropy(table[history, at]) - entropy(table[history, at] - n)
    moving, first = np.unique(words, return_index=True)
    every, at, total = np.arange(len(moving)), own[moving], np.add.reduceat(n, first)
    cost = growth(size[None, :], every * 0, total)
    cost[every, at] = entropy(size[at]) - entropy(size[at] - total)
    gain = np.add.reduceat(part, first, axis=0) - cost
    to = np.argmax(gain, axis=1)
    best[moving] = np.where(gain[every, to] > gain[every, at] + 1e-6, to, at)
    return best


def exchanged(rows: DataFrame, table: np.ndarray, block: int = 20_000) -> DataFrame:
    """Training tokens and new classes of the words of each chunk and bucket.

    ``new_words`` counts each training word in one of its rows.  A task holds one bucket:
    a bounded number of words, and at most 700 bytes a chunk for a word that all chunks hold.
    """
    classes = table.shape[1]

    def move(rows: pd.DataFrame) -> pd.DataFrame:
        joined = lambda column, kind: np.frombuffer(b"".join(rows[column]), kind)
        _, first, word = np.unique(joined("words", np.int64), return_index=True, return_inverse=True)
        own = joined("classes", np.uint8)[first].astype(np.int64)
        cells, at = np.unique(np.repeat(word, joined("sizes", np.uint8)) * classes + joined("histories", np.uint8), return_inverse=True)
        n = np.bincount(at, joined("n", np.int32), len(cells)).astype(np.int64)
        words, history, kind = cells // classes, cells % classes, own.copy()
        total = np.bincount(words, n, len(own)).astype(np.int64)
        # Blocks end between words.
        edges = np.unique(np.append(np.searchsorted(words, words[::block]), len(words)))
        for i, j in zip(edges[:-1], edges[1:]):
            part = slice(words[i], words[j - 1] + 1)
            kind[part] = best_classes(words[i:j] - words[i], history[i:j], n[i:j], own[part], table)
        is_new = np.zeros(len(word), np.int64)
        is_new[first] = total > 0
        ends = np.cumsum([len(x) // 8 for x in rows["words"]])
        split = lambda x: np.split(x, ends[:-1])
        return pd.DataFrame({"chunk": rows["chunk"], "bucket": rows["bucket"], "counts": [x.tobytes() for x in split(total[word])],
                             "classes": [x.tobytes() for x in split(kind[word].astype(np.uint8))], "new_words": [x.sum() for x in split(is_new)]})

    return rows.groupBy("bucket").applyInPandas(move, "chunk long, bucket long, counts binary, classes binary, new_words long")


def placed(chunks: DataFrame, words: DataFrame, buckets: int) -> DataFrame:
    """The chunks with their words' counts and classes replaced by those of ``words``."""

    def place(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("bucket")
        back = np.argsort(dealt(np.frombuffer(texts["hashes"].iloc[0], np.int64), buckets)[1])
        joined = lambda column, kind: np.frombuffer(b"".join(known[column]), kind)[back].tobytes()
        return texts.assign(counts=[joined("counts", np.int64)], classes=[joined("classes", np.uint8)],
                            new_words=known["new_words"].sum())

    none = F.lit("").cast("binary")
    return chunks.withColumns({"counts": none, "classes": none}).groupBy("chunk").cogroup(words.groupBy("chunk")).applyInPandas(place, CHUNK)


def clustered(docs: DataFrame, sweeps: int = SWEEPS, classes: int = CLASSES) -> DataFrame:
    """The chunks of ``docs`` after ``sweeps`` exchanges over the whole vocabulary.

    Sweeps write to two folders in turn, as each one reads only what the last one wrote.
    """
    spark = docs.sparkSession
    folders = [work_path(spark, "chunks_even"), work_path(spark, "chunks_odd")]

    def kept(chunks: DataFrame, step: int) -> DataFrame:
        chunks.write.mode("overwrite").option("compression", "zstd").parquet(folders[step % 2])
        return spark.read.schema(chunks.schema).parquet(folders[step % 2])

    chunks = kept(numbered(docs, classes), 0)
    held = chunks.agg(F.sum(F.length("hashes") / 8)).first()[0] or 0
    buckets = int(held // BUCKET_WORDS) + 1
    with short_lived_shuffles(spark):
        for sweep in range(sweeps):
            table = transitions(chunks, classes)[0, :-1]
            chunks = kept(placed(chunks, exchanged(followed(chunks, buckets, classes), table), buckets), sweep + 1)
    return chunks


def class_model_scores(docs: DataFrame, sweeps: int = SWEEPS, classes: int = CLASSES) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text, held_out) with a model of those not held out.

    Words are runs without ASCII white space, with A-Z lower-cased; every text has one
    more token, its end.  A null text is an empty one.  Returns doc_id, held_out,
    n_tokens, n_known (tokens that training saw), train_tokens, base_score (log10
    probability by add-half word frequencies), score (by the class model) and perplexity.
    Without training texts every token is unknown and certain: both scores are 0.
    """
    chunks = clustered(docs, sweeps, classes)
    after, once = transitions(chunks, classes)
    mass = after[:-1].sum(axis=0)
    total = mass.sum()
    distinct = chunks.agg(F.sum("new_words")).first()[0] or 0
    # A history's own counts, and as much as five tokens of what holds after any history.
    next_class = (after + 5 * mass / max(total, 1)) / (after.sum(axis=1, keepdims=True) + 5)
    unseen = (once.sum(axis=1) + 5 * (once[:-1].sum() + 1) / (total + 2)) / (after.sum(axis=1) + 5)
    unseen = np.minimum(unseen, 0.9) if total else np.ones(classes + 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                numbers, sizes = np.frombuffer(zstandard.decompress(row["numbers"]), np.int32), np.asarray(row["sizes"], np.int64)
                _, _, counts, kinds = opened(row)
                n, own = counts[numbers], kinds[numbers]
                # A word that training never saw is followed by what follows words seen once.
                history = before(np.where(n > 0, own, classes))
                base = np.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))
                known = (1 - unseen[history]) * ((1 - MIXED) * next_class[history, own] * n / np.maximum(mass[own], 1) + MIXED * n / max(total, 1))
                logs = np.log10(np.where(n > 0, np.maximum(known, 1e-300), unseen[history]))
                add = lambda x: np.add.reduceat(x, np.cumsum(sizes) - sizes)
                yield pd.DataFrame({"doc_id": row["doc_ids"], "held_out": row["held_out"], "n_tokens": sizes, "n_known": add((n > 0).astype(np.int64)),
                                    "train_tokens": int(total), "base_score": add(base), "score": add(logs), "perplexity": 10 ** (-add(logs) / sizes)})

    scored = chunks.mapInPandas(score, "doc_id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double")
    return scored.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; one fifth, fixed by the ids, is held out from training."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return class_model_scores(docs.withColumn("held_out", fold(F.col("doc_id")) == 1))
