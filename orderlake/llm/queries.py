"""The operators applied to the stored tables: one function (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.decontaminate import find_contamination
from orderlake.llm.main_text import extract_main_text
from orderlake.llm.mixing import mix_sources
from orderlake.llm.pieces import encode_pieces
from orderlake.llm.quality import judge_documents
from orderlake.llm.secrets import BASE_KINDS, scan_secrets
from orderlake.llm.simhash import near_duplicates
from orderlake.llm.token_files import read_token_files, write_token_files
from orderlake.llm.tokens import count_tokens
from orderlake.llm.toxicity import fit, score_toxicity
from orderlake.llm.warc import read_archives, write_archives
from orderlake.llm.whitening import whiten_vectors
from orderlake.sources.tables import read_table


def vocabulary_file(name: str) -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat ten-word passages of benchmark items."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    ids = F.array_sort(F.transform("item_ids", lambda x: x.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it is kept after line cleaning."""
    judged = judge_documents(read_table(spark, folder, "documents"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, for budgets and context limits."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as binary files and list them as read back."""
    written = write_token_files(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(*written)


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, checked by decoding them again."""
    encoded = encode_pieces(read_table(spark, folder, "documents"), vocabulary_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "n_pieces", "pieces_crc32", "restored")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by kind, and where they and linked parts stand."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as deduplicated web archives and list the records as read back."""
    written = write_archives(read_table(spark, folder, "pages"))
    return read_archives(*written).drop("url")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the component of near copies it belongs to."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of each page without its menus, adverts and other surroundings."""
    return extract_main_text(read_table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document. A fifth of the documents is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, folder, "documents")
    model = fit(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix takes of each document, so that sources meet their weighted targets."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    docs = read_table(spark, folder, "documents").select("doc_id", F.array("source").alias("sources"), words.alias("size"))
    mixed, sources = mix_sources(docs, weights=(5, 2, 1), share=1.5, max_uses=2)
    targets = spark.createDataFrame([(s, *v) for s, v in sources.items()], "source string, source_size bigint, target double")
    own = mixed.withColumn("own", F.col("sources")[0])
    return own.join(F.broadcast(targets), F.col("own").eqNullSafe(F.col("source"))).select(  # one row per source
        "doc_id", "size", "source_size", "target", "taken", "source")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings on the eight leading components of their covariance, each scaled to variance 1."""
    return whiten_vectors(read_table(spark, folder, "embeddings"), components=8)
