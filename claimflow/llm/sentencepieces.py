"""Exact SentencePiece encoding and decoding of whole documents.

Texts are normalised by the model, cut where no piece can reach across, and each distinct
stretch is encoded once per task through the prefix table of ``prefix_bpe``. Characters
outside the vocabulary fall back to byte pieces. Decoding is the model's own.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.batches import document_texts, read_bytes, small_batches
from claimflow.llm.prefix_bpe import REMEMBERED, BpeRules
from claimflow.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"


class PieceEncoder:
    """Encodes texts as the merge-type (BPE) model in ``model`` does."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        special = (self.model.is_control, self.model.is_unknown, self.model.is_unused,
                   self.model.is_byte)
        pieces = {self.model.id_to_piece(i): i for i in range(size)
                  if not any(is_kind(i) for is_kind in special)}
        order = {p: -self.model.get_score(i) for p, i in pieces.items()}
        self.rules = BpeRules(pieces, lambda left, right: order.get(left + right))
        self.bytes = {self.model.id_to_piece(i): i for i in range(size) if self.model.is_byte(i)}
        # A stretch ends before a space mark unless some piece has one after another character.
        inside = any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.stretches = re.compile("(?s).+" if inside else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, tuple[int, ...]] = {}

    def _stretch(self, text: str) -> list[int]:
        ids: list[int] = []
        for piece in self.rules.tokens(text):
            if piece in self.rules.ids:
                ids.append(self.rules.ids[piece])
            elif self.bytes:
                ids += [self.bytes[f"<0x{b:02X}>"] for b in piece.encode()]
            elif not ids or ids[-1] != self.model.unk_id():
                ids.append(self.model.unk_id())
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of ``text`` between the begin and end ids."""
        known, out = self.known, [self.model.bos_id()]
        if len(known) > REMEMBERED:
            known.clear()
        for stretch in self.stretches.findall(self.model.normalize(text)):
            ids = known.get(stretch)
            if ids is None:
                ids = tuple(self._stretch(stretch))
                if len(stretch) < 64:
                    known[stretch] = ids
            out += ids
        out.append(self.model.eos_id())
        return out


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so that known stretches are kept."""
    return PieceEncoder(model)


def encode_pieces(df: DataFrame, model_path: str, id_col: str = "doc_id",
                  text_col: str = "text", with_text: bool = True) -> DataFrame:
    """Token ids and the decoded text of every document.

    Returns ``id_col``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``; with ``with_text=False`` the SHA-256 digests ``ids_sha256`` and
    ``decoded_sha256`` stand in for the two large columns. A NULL text counts as empty and gives
    the begin and end ids; repeated rows give repeated results; an empty table gives no rows;
    other columns are not read.
    """
    spark = small_batches(df.sparkSession)
    model = spark.sparkContext.broadcast(read_bytes(spark, model_path))
    texts = document_texts(df, id_col, text_col)
    key = texts.schema[0].dataType.simpleString()
    values = ("ids binary, decoded string" if with_text
              else "ids_sha256 string, decoded_sha256 string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            counts, first, second = [], [], []
            for text in batch.column(1).to_pylist():
                ids = encoder.encode(text)
                packed = np.array(ids, "<u4").tobytes()
                decoded = encoder.model.decode(ids)
                counts.append(len(ids))
                first.append(packed if with_text else hashlib.sha256(packed).hexdigest())
                second.append(decoded if with_text
                              else hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()),
                 pa.array(first, pa.binary() if with_text else pa.string()),
                 pa.array(second, pa.string())],
                names=["id", "n_tokens", *(c.split()[0] for c in values.split(", "))])

    out = texts.mapInArrow(run, f"id {key}, n_tokens bigint, {values}")
    return out.withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece counts and digests of the encoded and decoded text of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_pieces(read_table(spark, root, "documents"), model, with_text=False)


def encoded_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline step: the documents with their token ids, ready for training."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_pieces(docs, model).select("doc_id", F.col("n_tokens"), "ids")
