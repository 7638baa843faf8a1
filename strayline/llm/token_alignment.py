"""Alignment of the tokens that two tokenizers give the same texts.

Two tokens are linked where their bytes overlap.  A pair of token ids is the better a
translation the more links hold it in the whole corpus, so every link is weighed by its
pair's count.  The counts come from external runs.

1. The links of a block of documents become records (pair, document, links), sorted with the
   second tokenizer's id first.  They are dealt out by that id into buckets; what a block has
   for a bucket is one run, compressed with zstd.
2. A heap merges the runs of a bucket in order of their pairs, a frame of records at a time,
   and counts each pair.  As all pairs of a second id follow each other, its maximum is known
   when they end.
3. Each run is then read once more; its records' counts are summed by document and streamed
   back to their block.

A bucket has so many runs as there are blocks, so its runs are merged in spans of bounded
size.  What is kept whole are the pairs of one bucket; the vocabularies bound their number.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from strayline.llm.tables import read_table, short_lived_shuffles, stored

WORD = re.compile("[ \n]+[^ \n]*")  # both tokenizers part texts before white space that follows other letters
OTHER_SPACE = re.compile("[^\\S \n]|[\x1c-\x1f\x85]")  # texts with such letters are encoded whole
DOC_BITS, BLOCK_DOCS = 24, 20_000


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones themselves, the others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Token ids of both tokenizers and their common boundaries, remembered for up to ``most`` words."""

    def __init__(self, byte_file: str, piece_file: str, most: int = 400_000):
        with open(byte_file, encoding="utf-8") as file:
            self.first = Tokenizer.from_str(file.read())
        self.first.encode_special_tokens = True
        model = sentencepiece_model_pb2.ModelProto()
        with open(piece_file, "rb") as file:
            model.ParseFromString(file.read())
        model.normalizer_spec.add_dummy_prefix = False  # texts come with their space
        self.second = SentencePieceProcessor(model_proto=model.SerializeToString())
        letters = byte_letters()
        special = {k: t.content.encode() for k, t in self.first.get_added_tokens_decoder().items()}
        self.first_bytes = [special.get(k) or bytes(letters[x] for x in self.first.id_to_token(k)) for k in range(self.first.get_vocab_size())]
        self.second_bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace("▁", " ").encode() for p in model.pieces]
        self.first_sizes, self.second_sizes = ([len(b) for b in table] for table in (self.first_bytes, self.second_bytes))
        self.sizes = np.array(self.first_sizes), np.array(self.second_sizes)
        self.most, self.words = most, {}

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both lists of ids, or nothing if one doesn't spell the text."""
        first, second = self.first.encode(text, add_special_tokens=False).ids, self.second.encode(text)
        plain = text.encode()
        if b"".join(map(self.first_bytes.__getitem__, first)) != plain or b"".join(map(self.second_bytes.__getitem__, second)) != plain:
            return None
        return np.array(first, np.int32), np.array(second, np.int32)

    def described(self, first: np.ndarray, second: np.ndarray) -> str:
        """The groups between common boundaries: ids of the first tokenizer, a bar, ids of the second."""
        sizes, others, out, ahead = self.first_sizes, self.second_sizes, [], 0
        other = iter(second.tolist())
        own, theirs = [], []
        for k in first.tolist():  # ahead: how far the second tokenizer's tokens reach beyond the first's
            own.append(str(k))
            ahead -= sizes[k]
            while ahead < 0:
                j = next(other)
                theirs.append(str(j))
                ahead += others[j]
            if not ahead:
                out.append(",".join(own) + "|" + ",".join(theirs))
                own, theirs = [], []
        return ";".join(out)

    def learn(self, words: list[str], together: int = 2_000) -> None:
        """Encode new words, many in one call, and part the ids at the words' ends."""
        if len(self.words) + len(words) > self.most:
            self.words.clear()
        lone = [w for w in words if w.isspace()]  # white space at a text's end would join the next word
        words = [w for w in words if not w.isspace()]
        for part in [words[k:k + together] for k in range(0, len(words), together)]:
            ids = self.encode("".join(part))
            if ids is None:  # a word that can't be spelled is among them
                lone += part
                continue
            ends = np.cumsum([len(w.encode()) for w in part])
            cuts = [np.append(0, np.searchsorted(np.cumsum(sizes[own]), ends) + 1).tolist() for sizes, own in zip(self.sizes, ids)]
            for k, word in enumerate(part):
                first, second = ids[0][cuts[0][k]:cuts[0][k + 1]], ids[1][cuts[1][k]:cuts[1][k + 1]]
                self.words[word] = first.tobytes(), second.tobytes(), self.described(first, second)
        for word in lone:
            ids = self.encode(word)
            self.words[word] = ids and (ids[0].tobytes(), ids[1].tobytes(), self.described(*ids))

    def align(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, str]]:
        """Both lists of ids and the description of every text, preceded by a space; all empty without tokens."""
        split = [[] if not t else None if OTHER_SPACE.search(t) else WORD.findall(" " + t) for t in texts]
        new = set().union(*filter(None, split)).difference(self.words)
        if len(self.words) + len(new) > self.most:
            new = set().union(*filter(None, split))
        self.learn(list(new))
        nothing = np.zeros(0, np.int32), np.zeros(0, np.int32), ""
        for text, words in zip(texts, split):
            if words is None:
                ids = self.encode(" " + text)
                yield (*ids, self.described(*ids)) if ids else nothing
            else:
                known = list(map(self.words.__getitem__, words))
                if not known or None in known:
                    yield nothing
                else:
                    first, second, groups = zip(*known)
                    yield np.frombuffer(b"".join(first), np.int32), np.frombuffer(b"".join(second), np.int32), ";".join(groups)


def linked(ends: np.ndarray, other_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all overlapping tokens, given where the tokens of both tokenizers end in the same bytes.

    Every stretch between two neighbouring ends lies in one token of each, and every overlap is one such stretch.
    """
    marks = np.zeros((2, int(ends[-1]) + 1 if len(ends) else 0), np.int32)
    marks[0, ends], marks[1, other_ends] = 1, 1
    stretches = np.flatnonzero(marks.any(axis=0))
    before = np.cumsum(marks, axis=1, dtype=np.int32) - marks
    return before[0, stretches], before[1, stretches]


def packed_run(keys: np.ndarray, links: np.ndarray, frame: int = 1 << 16) -> bytes:
    """Sorted records as a zstd run: frames of key differences and link counts, byte planes apart."""
    packer, out = zstandard.ZstdCompressor(level=1), []
    for k in range(0, len(keys), frame):
        own = np.diff(keys[k:k + frame], prepend=np.uint64(0))
        planes = [x.view(np.uint8).reshape(len(own), -1).T.tobytes() for x in (own, links[k:k + frame].astype("<u4"))]
        body = packer.compress(b"".join(planes))
        out += [len(body).to_bytes(4, "little"), len(own).to_bytes(4, "little"), body]
    return b"".join(out)


def frames_of(run: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The frames of a run: keys and link counts."""
    reader, at = zstandard.ZstdDecompressor(), 0
    while at < len(run):
        size, count = int.from_bytes(run[at:at + 4], "little"), int.from_bytes(run[at + 4:at + 8], "little")
        planes = np.frombuffer(reader.decompress(run[at + 8:at + 8 + size]), np.uint8).reshape(12, count)
        keys, links = (np.ascontiguousarray(part.T).view(kind).ravel() for part, kind in ((planes[:8], "<u8"), (planes[8:], "<u4")))
        yield np.cumsum(keys, dtype=np.uint64), links.astype(np.int64)
        at += 8 + size


def counted(pairs: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in order, with their summed links."""
    values, places = np.unique(pairs, return_inverse=True)
    return values, np.bincount(places, links, len(values)).astype(np.int64)


def merged_counts(runs: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge runs with a heap and count each pair; pairs come in order, each one once.

    Every run has one frame at hand, and the heap tells which of these ends first.  No later frame has
    pairs before that end, so all up to there are counted; the last pair may go on and waits.
    """
    heap, frames, at_hand = [], [frames_of(run) for run in runs], {}
    wait = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def advance(number: int) -> None:
        at_hand.pop(number, None)
        for keys, links in frames[number]:
            at_hand[number] = counted(keys >> np.uint64(DOC_BITS), links)
            heapq.heappush(heap, (int(at_hand[number][0][-1]), number))
            return

    for number in range(len(runs)):
        advance(number)
    while heap:
        end, ended = heapq.heappop(heap)
        taken = [wait]
        for number, (pairs, links) in at_hand.items():
            cut = int(np.searchsorted(pairs, np.uint64(end), side="right"))
            taken.append((pairs[:cut], links[:cut]))
            at_hand[number] = pairs[cut:], links[cut:]
        pairs, links = counted(*(np.concatenate(part) for part in zip(*taken)))
        done = int(np.searchsorted(pairs, np.uint64(end)))
        wait = pairs[done:], links[done:]
        yield pairs[:done], links[:done]
        advance(ended)
    yield wait


def aligned(docs: DataFrame, byte_file: str, piece_file: str, buckets: int = 64, block_bytes: int = 4_000_000, span: int = 256) -> DataFrame:
    """Align the tokens of a byte-level BPE file and a SentencePiece file in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are dropped.  A space goes before every text, as the
    second tokenizer adds it by itself.  A text that is null or empty, or that the tokens of one tokenizer
    don't spell exactly, has no tokens.  Null and repeated ids are kept as they are.
    Returns doc_id; n_a and n_b, the numbers of tokens; n_groups, the stretches between common boundaries;
    n_links; n_best, the links whose pair has the highest count among those of its second id; count_sum, the
    summed counts of all links' pairs; and groups_sha256, the digest of the groups' ids (empty without tokens).
    """
    spark = docs.sparkSession
    schema = "doc_id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(byte_file, piece_file)
        pair_bits = max(1, (len(aligner.first_sizes) - 1).bit_length())
        per_bucket = -(-len(aligner.second_sizes) // buckets)
        block = TaskContext.get().partitionId() << 32

        def written(ids: list, texts: list) -> pd.DataFrame:
            facts, firsts, seconds = [], [], []
            for doc_id, (first, second, groups) in zip(ids, aligner.align(texts)):
                n_groups = groups.count(";") + 1 if groups else 0
                facts.append((doc_id, len(first), len(second), n_groups, len(first) + len(second) - n_groups, sha256(groups.encode()).hexdigest() if groups else ""))
                firsts.append(first)
                seconds.append(second)
            a, b = np.concatenate(firsts), np.concatenate(seconds)
            i, j = linked(np.cumsum(aligner.sizes[0][a]), np.cumsum(aligner.sizes[1][b]))
            document = np.repeat(np.arange(len(ids), dtype=np.uint64), [len(x) for x in firsts])[i]
            side = b[j].astype(np.uint64)  # dealt out by the rest, as frequent tokens have neighbouring ids
            side = side % np.uint64(buckets) * np.uint64(per_bucket) + side // np.uint64(buckets)
            keys, links = np.unique((side << np.uint64(pair_bits) | a[i].astype(np.uint64)) << np.uint64(DOC_BITS) | document, return_counts=True)
            cuts = np.searchsorted(keys, np.arange(1, buckets, dtype=np.uint64) * np.uint64(per_bucket) << np.uint64(pair_bits + DOC_BITS))
            runs = [(k, packed_run(x, n)) for k, (x, n) in enumerate(zip(np.split(keys, cuts), np.split(links, cuts))) if len(x)]
            facts = [dict(zip(("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"), f)) for f in facts]
            return pd.DataFrame([(block, None, None, facts)] + [(block, k, run, None) for k, run in runs], columns=["block", "bucket", "run", "docs"]).astype({"bucket": "Int32"})

        ids, texts, total = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id)
                texts.append(text)
                total += len(text or "")
                if total >= block_bytes or len(ids) == BLOCK_DOCS:
                    yield written(ids, texts)
                    block, ids, texts, total = block + 1, [], [], 0
        if ids:
            yield written(ids, texts)

    def count(group: pd.DataFrame) -> pd.DataFrame:
        parts = list(merged_counts(list(group["run"])))
        pairs, links = (np.concatenate(p) for p in zip(*parts))
        return pd.DataFrame({"bucket": group["bucket"].iloc[0], "pair": pairs.astype(np.int64), "links": links})

    def ranked(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("pair")
        pairs, links = group["pair"].to_numpy(), group["links"].to_numpy()
        starts = np.flatnonzero(np.diff(pairs >> bits, prepend=-1))
        most = np.repeat(np.maximum.reduceat(links, starts), np.diff(np.append(starts, len(pairs))))
        return pd.DataFrame({"bucket": [group["bucket"].iloc[0]], "pairs": [pairs.tobytes()], "links": [links.tobytes()], "best": [(links == most).tobytes()]})

    def contribute(runs: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(runs):
            pairs, total, best = (np.frombuffer(table[c].iloc[0], kind) for c, kind in (("pairs", np.int64), ("links", np.int64), ("best", bool)))
        for block, run in zip(runs["block"], runs["run"]):
            sums = np.zeros((2, BLOCK_DOCS), np.int64)
            for keys, links in frames_of(run):
                at = np.searchsorted(pairs, (keys >> np.uint64(DOC_BITS)).astype(np.int64))
                document = (keys & np.uint64((1 << DOC_BITS) - 1)).astype(np.int64)
                np.add.at(sums[0], document, total[at] * links)
                np.add.at(sums[1], document, best[at] * links)
            rows.append((block, zstandard.compress(sums.tobytes(), 1)))
        return pd.DataFrame(rows, columns=["block", "sums"])

    def add(docs: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame(list(docs["docs"].iloc[0]))
        sums = np.zeros((2, BLOCK_DOCS), np.int64)
        for part in parts["sums"]:
            sums += np.frombuffer(zstandard.decompress(part), np.int64).reshape(2, -1)
        return out.assign(count_sum=sums[0, :len(out)], n_best=sums[1, :len(out)])

    bits = max(1, (Tokenizer.from_file(byte_file).get_vocab_size() - 1).bit_length())
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Ids travel as text so that nulls survive the trip through pandas.
    table = stored(docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(align, f"block long, bucket int, run binary, docs array<struct<{schema.replace(' ', ':').replace(',:', ',')}>>"), "runs")
    blocks, runs = table.where("docs is not null").select("block", "docs"), table.where("run is not null").select("block", "bucket", "run")
    spans = -(-blocks.count() // span) or 1
    runs = runs.withColumn("span", F.pmod(F.xxhash64("block"), F.lit(spans)).cast("int"))
    with short_lived_shuffles(spark):
        counts = runs.groupBy("bucket", "span").applyInPandas(count, "bucket int, pair long, links long").groupBy("bucket", "pair").agg(F.sum("links").alias("links"))
        tables = stored(counts.groupBy("bucket").applyInPandas(ranked, "bucket int, pairs binary, links binary, best binary"), "pairs")
        every = tables.withColumn("span", F.explode(F.sequence(F.lit(0), F.lit(spans - 1))))
        parts = stored(runs.groupBy("bucket", "span").cogroup(every.groupBy("bucket", "span")).applyInPandas(contribute, "block long, sums binary"), "sums")
    out = blocks.groupBy("block").cogroup(parts.groupBy("block")).applyInPandas(add, f"{schema}, count_sum long, n_best long")
    return out.withColumn("doc_id", F.col("doc_id").cast(kind))


def aligned_documents(spark: SparkSession, folder: str, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies align in every document.

    The files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    byte_file = byte_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    piece_file = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = aligned(read_table(spark, folder, "documents", "doc_id", "text"), byte_file, piece_file)
    return docs.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
