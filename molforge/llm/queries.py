"""Jobs over a folder of tables: each reads its table, applies one operator and returns the whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molforge.llm import decontaminate, host_rules, jaccard_join, language, licenses, pieces, repeated_passages, sharding, token_alignment, toxicity, url_filter

#: Verdicts for hosts, their subdomains and paths.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
#: Documents this likely to be toxic are rejected.
TOXIC_SCORE = 0.3


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def _fold(key: str, n: int):
    """Remainder of the CRC-32 of a key's digits: splits rows for learning and testing."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % n


def shard_documents(spark: SparkSession, location: str) -> DataFrame:
    """Deal all documents into 8 shards that hold the same mixture of sources."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    slim = _table(spark, location, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"))
    dealt = sharding.interleave(slim, 8)
    return dealt.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def judge_documents(spark: SparkSession, location: str) -> DataFrame:
    """Measure all documents and judge them by their own failures and those of their source."""
    docs = _table(spark, location, "documents").select("doc_id", "text", "source")
    return host_rules.judge_documents(docs).select("doc_id", *host_rules.MEASURES, "base_failed", "kept", "host_failed")


def judge_urls(spark: SparkSession, location: str) -> DataFrame:
    """Allow or block the URL of every page."""
    model = url_filter.UrlModel.fit(url_filter.labelled_urls(spark))
    return url_filter.filter_urls(_table(spark, location, "pages").select("page_id", "url"), model, URL_RULES).drop("url")


def benchmark_passages(spark: SparkSession, location: str) -> DataFrame:
    """Every passage of a benchmark text in a document: where it stands and how many edits it has."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, _table(spark, location, "benchmark"))
    return found.select("doc_id", F.inline("passages"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict the language of all documents with a model learned from two thirds of them."""
    docs = _table(spark, location, "documents").select("doc_id", "text", "lang")
    held_out = _fold("doc_id", 3) == 1
    model = language.train(docs.where(~held_out))
    found = language.detect_language(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Score all documents for toxicity with a model learned from three quarters of the labels."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 4) == 2
    model = toxicity.train(docs, _table(spark, location, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Group all documents that links between near copies connect."""
    return jaccard_join.link_texts(_table(spark, location, "documents"))


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """What every document says about its licence."""
    return licenses.scan_licenses(_table(spark, location, "documents").select("doc_id", "text")).drop("text")


def encode_documents(spark: SparkSession, location: str, model_path: str | None = None) -> DataFrame:
    """Encode all documents with the pieces of a SentencePiece model, and check that they decode to the same text.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names, if no path is given.
    """
    codec = pieces.PieceCodec(spark, model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = _table(spark, location, "documents").select("doc_id", "text", codec.encode(F.col("text")).alias("ids"))
    same = codec.decode(F.col("ids")) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", same.alias("restored"))


def align_document_tokens(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Align a byte-level and a SentencePiece tokenization of all documents, and tell how usual their links are.

    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` are in the folder that TOKENIZER_DIR names, if none is given.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_texts(_table(spark, location, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def remove_repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document stands elsewhere too in passages of 200 bytes or more, and a hash of what remains."""
    found = repeated_passages.find_repeats(_table(spark, location, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, part: total + part["end"] - part["start"])
    return found.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("repeats").cast("long").alias("n_spans"), F.sha2(repeated_passages.cut_repeats(F.col("text"), F.col("repeats")), 256).alias("kept_sha256"))
