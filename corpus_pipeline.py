"""Prepare a corpus for training: filter, deduplicate, decontaminate, mask and encode.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is stored as Parquet and
read again as the next stage's documents. All stages but the last keep the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlake.config import new_work_dir
from orderlake.llm.decontaminate import drop_contaminated
from orderlake.llm.pieces import encode_pieces
from orderlake.llm.quality import clean_documents
from orderlake.llm.secrets import mask_secrets
from orderlake.llm.simhash import drop_near_duplicates
from orderlake.sources.tables import read_table

SHINGLE_WORDS, MAX_BITS = 4, 4


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines, and documents that are poor or lose too much text."""
    return clean_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold passages of benchmark items."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials and the parts linked to them."""
    return mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts for training."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_benchmarks),
    ("secret scan", hide_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next."""
    docs, work = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
