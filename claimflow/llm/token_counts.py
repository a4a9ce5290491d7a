"""Exact token counts of every prefix of a text, for budgets and truncation.

A byte-level BPE tokenizer first cuts a text into words, then merges within each. A word's
prefix table (``prefix_bpe``) holds the token count of all its prefixes, so a running total
over the words gives the count of any prefix of the text without encoding it again.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from claimflow.llm.batches import document_texts, read_bytes, small_batches
from claimflow.llm.prefix_bpe import REMEMBERED, BpeRules
from claimflow.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
# The word pattern of byte-level BPE tokenizers.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the byte-level BPE tokenizer described by ``spec`` (its JSON) does."""

    def __init__(self, spec: bytes):
        spec_json = json.loads(spec)
        order = {tuple(m if isinstance(m, list) else m.split(" ")): i
                 for i, m in enumerate(spec_json["model"]["merges"])}
        self.rules = BpeRules(spec_json["model"]["vocab"], lambda *pair: order.get(pair))
        self.alphabet = byte_alphabet()
        # Special tokens found in a text count as one; whatever else has their form is text.
        special = sorted((t["content"] for t in spec_json["added_tokens"]), key=len, reverse=True)
        self.special = set(special)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.words = regex.compile(WORDS)
        self.known: dict[str, int] = {}

    def _parts(self, text: str) -> list[str]:
        if self.cut is None or not any(s in text for s in self.special):
            return self.words.findall(text)
        return [w for part in self.cut.split(text)
                for w in ([part] if part in self.special else self.words.findall(part))]

    def _table(self, word: str) -> list[int]:
        """Token counts of the byte prefixes of ``word``."""
        return self.rules.prefix_counts("".join([self.alphabet[b] for b in word.encode()]))

    def _counts(self, text: str) -> tuple[list[str], list[int]]:
        """The words of ``text`` and the token count of each."""
        known, words = self.known, self._parts(text)
        if len(known) > REMEMBERED:
            known.clear()
        counts = []
        for word in words:
            n = known.get(word)
            if n is None:
                n = 1 if word in self.special else self._table(word)[-1]
                if len(word) < 64:
                    known[word] = n
            counts.append(n)
        return words, counts

    def count(self, text: str) -> int:
        return sum(self._counts(text)[1])

    def prefix_counts(self, text: str) -> list[int]:
        """The token count of each prefix of ``text``, from the empty one to the whole text.

        Within a word the counts are those of its own table. A cut can change how the end of
        the prefix falls into words (a run of white space, a clipped contraction or special
        token); that last stretch alone is counted afresh.
        """
        out, before = [0], 0
        words, counts = self._counts(text)
        for i, (word, n) in enumerate(zip(words, counts, strict=True)):
            plain = word not in self.special and not word.isspace() and word[0] != "'"
            if plain:
                table, at = self._table(word), 0
                for c in word:
                    at += len(c.encode())
                    out.append(before + table[at])
            else:
                # White space that was split in two before a word belongs together at a cut.
                joined = i and word.isspace() and words[i - 1].isspace()
                head = words[i - 1] if joined else ""
                base = before - (counts[i - 1] if joined else 0)
                out += [base + self.count(head + word[:k]) for k in range(1, len(word))]
                out.append(base + self.count(head + word))
            before += n
        return out

    def fitting(self, text: str, limit: int) -> tuple[int, int]:
        """The token count of ``text`` and how many of its characters fit in ``limit`` tokens.

        The characters are those of the longest prefix made of whole words.
        """
        words, counts = self._counts(text)
        totals = list(accumulate(counts))
        n = totals[-1] if totals else 0
        if n <= limit:
            return n, len(text)
        return n, sum(map(len, words[:bisect_right(totals, limit)]))


@lru_cache(maxsize=1)
def _counter(spec: bytes) -> TokenCounter:
    """One counter for all tasks of a Python worker, so that known words are kept."""
    return TokenCounter(spec)


def count_tokens(df: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and what of it fits in ``limit`` tokens.

    Returns ``id_col``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_chars`` (the
    longest prefix of whole words within the limit). A NULL text counts as empty with no
    tokens; repeated rows give repeated results; an empty table gives no rows; other columns
    are not read.
    """
    spark = small_batches(df.sparkSession)
    spec = spark.sparkContext.broadcast(read_bytes(spark, tokenizer_path))
    texts = document_texts(df, id_col, text_col)
    key = texts.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(spec.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [counter.fitting(t, limit) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array([n for n, _ in found], pa.int64()),
                 pa.array([n > limit for n, _ in found], pa.bool_()),
                 pa.array([k for _, k in found], pa.int64())],
                names=["id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    out = texts.mapInArrow(run, f"id {key}, n_bytes bigint, n_tokens bigint, "
                                "over_limit boolean, fitting_chars bigint")
    return out.withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document against the default limit."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_table(spark, root, "documents"), tokenizer)
