"""Own encoders against the tokenizer libraries, on small texts made up for the tests."""

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from claimflow.llm.sentencepieces import MODEL_FILE, PieceEncoder, encode_pieces
from claimflow.llm.token_counts import TOKENIZER_FILE, TokenCounter, count_tokens
from claimflow.llm.token_files import TOKENIZER_FILE as WORD_FILE
from claimflow.llm.token_files import pack, read_token_files, unpack, write_token_files

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["", " ", "  a  b ", "ａb\tc\n\nd", "é ﬁ\x00x​", "a<|endoftext|>  b<s> c</s>", "x▁y▁▁",
         "日本語 😀😀 ok", "a" * 700, "ab" * 300, " " * 40, "it's don't we'RE 'll ' s", "aaaa bbbbbbb\r\n\r\n \n x",
         "The quick brown fox, jumping over 12345 lazy dogs!"]


def spec(name):
    with open(os.path.join(FOLDER, name), "rb") as file:
        return file.read()


def test_pieces_equal_the_library():
    model = sentencepiece.SentencePieceProcessor(model_proto=spec(MODEL_FILE))
    encoder = PieceEncoder(spec(MODEL_FILE))
    for text in TEXTS:
        assert encoder.encode(text) == model.encode(text, add_bos=True, add_eos=True)


def test_token_count_of_every_prefix_equals_the_library():
    library = Tokenizer.from_str(spec(TOKENIZER_FILE).decode())
    counter = TokenCounter(spec(TOKENIZER_FILE))
    for text in TEXTS:
        text = text[:120]
        wanted = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert counter.prefix_counts(text) == wanted
        n, chars = counter.fitting(text, 5)
        assert n == wanted[-1] and wanted[chars] <= 5


@pytest.mark.parametrize("values", [[], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], range(1000)])
def test_coded_values_round_trip(values):
    values = np.array(values, "<u4")
    assert unpack(*pack(values), len(values)).tolist() == values.tolist()


def test_token_files_round_trip_in_order(spark, scratch):
    library = Tokenizer.from_str(spec(WORD_FILE).decode())
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(50, None, "x"), (50, None, "x")]
    df = spark.createDataFrame(rows[::-1], "doc_id long, text string, start string")
    write_token_files(df, scratch + "/files", os.path.join(FOLDER, WORD_FILE))
    found = sorted(read_token_files(spark, scratch + "/files").collect(), key=lambda r: r["start"])
    at = 0
    for (doc, text, _), row in zip(rows, found, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert (int(row["id"]), row["start"], row["ids"], row["ids_crc32"]) == (doc, at, ids, zlib.crc32(ids))
        at += row["n_tokens"]
    write_token_files(df.limit(0), scratch + "/none", os.path.join(FOLDER, WORD_FILE))
    assert read_token_files(spark, scratch + "/none").count() == 0


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 0), (None, "a b", 0), (2, "a b", 0), (2, "a b", 0)],
                               "doc_id long, text string, n_tokens int")
    pieces = encode_pieces(df, os.path.join(FOLDER, MODEL_FILE)).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["decoded"]) for r in pieces) == [
        (0, 4, "a b"), (1, 2, ""), (2, 4, "a b"), (2, 4, "a b")]
    counts = count_tokens(df, os.path.join(FOLDER, TOKENIZER_FILE), limit=1).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["over_limit"], r["fitting_chars"]) for r in counts) == [
        (0, 2, True, 1), (1, 0, False, 0), (2, 2, True, 1), (2, 2, True, 1)]
    assert encode_pieces(df.limit(0), os.path.join(FOLDER, MODEL_FILE)).count() == 0
