"""Preparation of a text corpus for training, in stages.

Each stage takes (spark, docs, folder): the documents that the stage before kept, and
the folder of source tables.  All but the last return documents with their columns;
between stages the documents are written as a table and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floeflow.llm import packing, perplexity, personal_data, shingle_join, toxicity
from floeflow.llm.common import table, tokenizer_file
from floeflow.session import reuse


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity machine, trained on the labelled ones, lets pass."""
    return toxicity.keep_clean(docs, toxicity.fit(table(spark, folder, "documents"), table(spark, folder, "labels")))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that read like the trusted ones of their language."""
    return perplexity.keep_good(docs, table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id."""
    return shingle_join.keep_one(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces and their places in training sequences."""
    return packing.pack(packing.pieces(docs.select("doc_id", "text"), tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = reuse(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
