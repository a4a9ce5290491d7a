"""From raw documents to token ids for language-model training.

Each stage takes the documents that the one before it kept and is written as a table, so that a lost
executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.llm.decontaminate import without_benchmark
from claimflow.llm.ngram_join import one_of_each_group
from claimflow.llm.quality import good_documents
from claimflow.llm.secret_scan import without_secrets
from claimflow.llm.sentencepieces import encoded_documents
from claimflow.operators.materialize import materialize
from claimflow.sources.tables import read_table

STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("secret scans", without_secrets),
    ("SentencePiece encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents under ``sf_dir`` after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
