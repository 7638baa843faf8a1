"""Subword pieces of texts by Viterbi search that shares prefixes between words.

The pieces are those of a SentencePiece model file; their log-probabilities follow
Zipf's law over the file's ranks.  A word is marked by the space before it.  The
distinct words of many texts are sorted, which is a depth-first walk of their trie: the
best scores of all positions that a word shares with the one before it are kept, and
only the rest is searched.  What no piece covers is spelled in bytes, so decoding gives
back every text exactly.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strayline.llm.tables import read_table

MARKED = re.compile("[ \n][^ \n]*|[^ \n]+")  # a word with the space or line break before it


class Pieces:
    """A piece vocabulary: log-probabilities by piece, ids, and the ids of single bytes."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.ids, self.scores, self.bytes, self.texts = {}, {}, [0] * 256, {}
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                self.bytes[int(piece[3:5], 16)] = k
                self.texts[k] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(k) or model.is_unknown(k)):
                piece = piece.replace("▁", " ")
                self.ids[piece], self.scores[piece], self.texts[k] = k, -float(np.log(k + 1)), piece.encode("utf-8")
        # Scores by every ending of a piece; endings that are no pieces themselves say that a longer one may follow.
        self.endings = {piece[k:]: -np.inf for piece in self.ids for k in range(len(piece))} | self.scores
        self.byte_score = -2 * float(np.log(model.get_piece_size()))

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """The best pieces of each of some distinct words, in sorted order."""
        best, back, last = [0.0], [0], ""
        find, byte_score = self.endings.get, self.byte_score
        for word in sorted(words):
            shared = len(os.path.commonprefix((word, last)))
            del best[shared + 1:], back[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                letter = word[end - 1]
                top, start = best[end - 1] + byte_score * (1 if letter.isascii() else len(letter.encode("utf-8"))), -1
                for begin in range(end - 1, -1, -1):
                    score = find(word[begin:end])
                    if score is None:
                        break
                    if best[begin] + score >= top:  # the longer piece wins ties
                        top, start = best[begin] + score, begin
                best.append(top)
                back.append(start)
            last, out, end = word, [], len(word)
            while end:
                begin = back[end]
                if begin < 0:
                    out += [self.bytes[b] for b in reversed(word[end - 1].encode("utf-8"))]
                    end -= 1
                else:
                    out.append(self.ids[word[begin:end]])
                    end = begin
            yield word, out[::-1]

    def text(self, ids: list[int]) -> str:
        """The text that some pieces spell."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")


def parts_of(texts: pd.Series, letters: int) -> Iterator[pd.Series]:
    """Runs of consecutive texts, cut at every ``letters`` characters, so that a part's distinct words fit in memory."""
    return (part for _, part in texts.groupby(texts.str.len().cumsum() // letters))


def encoded(docs: DataFrame, model_file: str, letters: int = 20_000_000) -> DataFrame:
    """Add ``ids``, the pieces of ``text``, and ``restored`` to the columns of ``docs``.

    ``restored`` says whether decoding the ids gives the text back; it is found in the same
    pass, so that the ids needn't travel to a second Python worker.  A null or empty text
    has no pieces.  A Python worker searches the words of about ``letters`` characters of text
    in one walk.
    """
    pieces = Pieces(model_file)

    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            for part in parts_of(batch.fillna(""), letters):
                words = set()
                for text in part:
                    words.update(MARKED.findall(text))
                known, changed = {}, set()
                for word, ids in pieces.segment(words):
                    known[word] = array("i", ids).tobytes()
                    if pieces.text(ids) != word:
                        changed.add(word)
                found, restored = [], []
                for text in part:  # split again, as the words of all texts are too many to hold
                    split = MARKED.findall(text)
                    found.append(np.frombuffer(b"".join(map(known.__getitem__, split)), np.int32))
                    restored.append("".join(split) == text and changed.isdisjoint(split))
                yield pd.DataFrame({"ids": pd.Series(found, dtype=object), "restored": pd.Series(restored, dtype=bool)})

    encode.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    result = F.pandas_udf(encode, "ids array<int>, restored boolean")("text")
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("ids", "restored")]
    return docs.select(*own, result.alias("pieces of the text")).select(*own, "`pieces of the text`.*")


def decoded(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to the columns of ``docs``; null ids give an empty text."""
    pieces = Pieces(model_file)

    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([pieces.text(x.tolist()) if x is not None else "" for x in ids], dtype=object)

    decode.__annotations__ = {"ids": pd.Series, "return": pd.Series}
    return docs.withColumn("decoded", F.pandas_udf(decode, "string")("ids"))


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Pieces of every document: their number, the ids, and whether decoding restores the text.

    The model file defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = encoded(read_table(spark, folder, "documents", "doc_id", "text"), model_file)
    return docs.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "restored")
