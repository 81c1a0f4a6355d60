"""Prepare a corpus for training: one stage after another, from raw documents to token ids.

``run(spark, root)`` applies ``STAGES`` to the documents below ``root``. Each stage's
result is written to the folder that the cluster shares and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.mixing import mixed
from opsledger.llm.pieces import MODEL, encode_pieces
from opsledger.llm.radix import one_of_each_text
from opsledger.llm.repetition import repetition_rules
from opsledger.llm.simhash import one_of_each_group
from opsledger.llm.storage import stored
from opsledger.sources.tables import read_table


def drop_repetitive(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the rules on length and repetition."""
    return repetition_rules(docs).where("kept").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return one_of_each_text(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs, shingle=4, distance=4)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents left out or repeated so that sources meet their target weights."""
    return mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document of the mix."""
    encoded = encode_pieces(docs.select("doc_id", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL), decoded=False)
    return encoded.select("doc_id", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality_rules", drop_repetitive),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of the deduplicated, mixed corpus, one row per emitted document."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
