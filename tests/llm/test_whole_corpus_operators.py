"""Clusters, repeated passages and token alignment against plain-Python versions on odd small rows."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strayline.llm import centroids, repeated_passages, token_alignment

BYTE_FILE, PIECE_FILE = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
DOCS = "doc_id long, text string, block string, ids int"  # with columns whose names the operators use themselves


def digest(value):
    return hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Texts with shared passages at all offsets, an exact copy, a run of one letter, and odd ones."""
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9))) for _ in range(n))
    passage = prose(120)
    out = [prose(rng.randint(1, 200)) for _ in range(20)]
    out += [prose(rng.randint(0, 30)) + passage[k:k + rng.randint(150, 500)] + prose(rng.randint(0, 30)) for k in range(0, 60, 3)]
    out += [out[0], out[0], "x" * 900, passage[:199], passage[:200], None, "", " ", "a", "two  spaces \n\n and\tlines ", "한국어 텍스트 <|endoftext|> </s>", "a▁b", "　wide\x1c", prose(20_000)]
    return out


def write(spark, folder, table, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{table}.parquet")


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    write(spark, path, "documents", [*((i, t, "x", 1) for i, t in enumerate(texts)), (None, texts[3], None, None), (5, texts[5], "x", 1)], DOCS)
    return path


@pytest.fixture(scope="module")
def rows(texts):
    return [*enumerate(texts), (None, texts[3]), (5, texts[5])]


def sorted_rows(rows):
    return sorted(tuple(-1 if x is None else x for x in r) for r in rows)


def test_repeated_passages_equal_a_count_of_all_strings(spark, folder, rows):
    plain = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k:k + 200] for _, t in plain for k in range(len(t) - 199))
    want = []
    for i, text in plain:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k:k + 200] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want.append((i, len(text), int(gone.sum()), spans, digest(bytes(b for b, g in zip(text, gone) if not g))))
    assert sorted_rows(repeated_passages.unrepeated_documents(spark, folder).collect()) == sorted_rows(want)
    assert 20 < sum(r[2] > 0 for r in want) < len(want) - 10


def test_passages_are_found_between_blocks_and_ranges(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = sorted_rows(repeated_passages.without_repeats(docs).select("doc_id", "kept").collect())
    small = repeated_passages.without_repeats(docs.repartition(5), ranges=1, block_bytes=300, bucket_bytes=1_000)
    assert sorted_rows(small.select("doc_id", "kept").collect()) == want
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0


def spelled_alignment(rows):
    """Tokens of whole texts, linked pair by pair."""
    first, second = Tokenizer.from_file(BYTE_FILE), SentencePieceProcessor(model_file=PIECE_FILE)
    first.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    first_bytes = lambda k: bytes(letters[c] for c in first.id_to_token(k))
    second_bytes = lambda k: bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode()

    def spans(ids, spell):
        out, at = [], 0
        for k in ids:
            out.append((at, at + len(spell(k)), k))
            at = out[-1][1]
        return out

    docs, counts = [], Counter()
    for i, text in rows:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        if not text or b"".join(map(first_bytes, a)) != b"".join(map(second_bytes, b)) or b"".join(map(first_bytes, a)) != (" " + text).encode():
            docs.append((i, [], [], [], ""))
            continue
        a, b, links, start = spans(a, first_bytes), spans(b, second_bytes), [], 0
        for begin, end, k in a:
            while b[start][1] <= begin:
                start += 1
            links += [(k, m) for other, _, m in b[start:start + end - begin] if other < end]
        groups, last = [], 0
        ends = {e for _, e, _ in b}
        side = lambda tokens, lo, hi: ",".join(str(k) for s, e, k in tokens if lo <= s and e <= hi)
        for _, end, _ in a:
            if end in ends:
                near_a, near_b = ([t for t in tokens if last <= t[0] < end] if len(tokens) < 3_000 else None for tokens in (a, b))
                groups.append(side(near_a, last, end) + "|" + side(near_b, last, end) if near_a is not None and near_b is not None else "")
                last = end
        counts.update(links)
        docs.append((i, a, b, links, ";".join(groups)))
    best = Counter()
    for (_, m), n in counts.items():
        best[m] = max(best[m], n)
    return [(i, len(a), len(b), g.count(";") + 1 if g else 0, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             digest(g) if g else "") for i, a, b, links, g in docs]


def test_alignment_equals_linking_pair_by_pair(spark, folder, rows):
    got = sorted_rows(token_alignment.aligned_documents(spark, folder).collect())
    want = sorted_rows(spelled_alignment(rows))
    long = {r[0] for r in want if r[1] >= 3_000 or r[2] >= 3_000}  # their groups are not spelled by the plain version
    assert [r[:-1] for r in got] == [r[:-1] for r in want]
    assert [r for r in got if r[0] not in long] == [r for r in want if r[0] not in long]
    assert sum(r[1] == 0 for r in got) >= 3 and len(long) == 1


def test_runs_merge_in_order_whatever_their_frames():
    rng = np.random.default_rng(1)
    runs, counts = [], Counter()
    for _ in range(7):
        keys = np.unique(rng.integers(0, 60, 500).astype(np.uint64) << np.uint64(token_alignment.DOC_BITS) | rng.integers(0, 99, 500).astype(np.uint64))
        links = rng.integers(1, 5, len(keys))
        for key, n in zip(keys.tolist(), links.tolist()):
            counts[key >> token_alignment.DOC_BITS] += n
        runs.append(token_alignment.packed_run(keys, links, frame=int(rng.integers(1, 90))))
    merged = [(p, n) for pairs, links in token_alignment.merged_counts(runs) for p, n in zip(pairs.tolist(), links.tolist())]
    assert merged == sorted(counts.items())
    assert [x for part in token_alignment.merged_counts([]) for x in part[0]] == []


def test_alignment_of_small_blocks_and_of_no_rows(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts[:30])), "doc_id long, text string")
    whole = token_alignment.aligned(docs, BYTE_FILE, PIECE_FILE)
    small = token_alignment.aligned(docs.repartition(3), BYTE_FILE, PIECE_FILE, buckets=3, block_bytes=500, span=2)
    assert sorted_rows(small.collect()) == sorted_rows(whole.collect())
    assert token_alignment.aligned(docs.limit(0), BYTE_FILE, PIECE_FILE).count() == 0


def test_clusters_equal_plain_rounds(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(int(i), [float(np.float32(x)) for x in rng.normal(rng.integers(0, 6), 0.3, 64)]) for i in range(400)]
    rows += [(7, rows[7][1]), (None, rows[8][1])] + [(1000 + i, rows[9][1]) for i in range(150)]  # a third share one vector
    odd = [(2000, None), (2001, [1.0] * 63), (2002, [None] + [1.0] * 63), (2003, [math.nan] * 64), (2004, [math.inf] * 64), (2005, [])]
    write(spark, tmp_path, "embeddings", rows + odd, "vec_id long, embedding array<float>")
    vectors = np.array([[math.floor(64 * x) for x in v] for _, v in rows])
    start = sorted(range(len(rows)), key=lambda k: (digest(f"1:{'' if rows[k][0] is None else rows[k][0]}"), vectors[k].tolist()))[:16]
    centres = vectors[start].copy()
    for turn in range(4):
        distances = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        best, least = distances.argmin(axis=1), distances.min(axis=1)
        if turn < 3:
            for k in set(best.tolist()):
                centres[k] = vectors[best == k].sum(axis=0) // (best == k).sum()
    want = [(i, int(k), int(d), int(least[best == k].sum()), int(least.sum()), digest(",".join(map(str, centres[k].tolist())))) for (i, _), k, d in zip(rows, best, least)]
    assert sorted_rows(centroids.embedding_clusters(spark, str(tmp_path)).collect()) == sorted_rows(want)


def test_bounds_spare_most_distances():
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(3_000, 64)) * np.geomspace(200, 1, 64)).astype(np.int64)
    centres = vectors[:16]
    axes = np.eye(64)
    best, least, computed = centroids.nearest(vectors, centroids.shortened(vectors, axes, 12), centres, centroids.shortened(centres, axes, 12))
    distances = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (best == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()
    assert computed < 0.4 * distances.size


def test_clusters_of_few_and_of_huge_vectors(spark):
    schema = "vec_id long, vector array<long>"
    got = centroids.cluster(spark.createDataFrame([(1, [0, 0]), (2, [5, 0]), (3, [1 << 40, 0])], schema))[0].collect()
    assert {r["vec_id"]: r["distance"] for r in got} == {1: 0, 2: 0, 3: None}
    assert centroids.cluster(spark.createDataFrame([], schema))[0].count() == 0
