"""Runnable jobs over the tables ``documents``, ``labels`` and ``pages`` in a data folder.

Each job is a function of (spark, data_dir) and returns a DataFrame with a
row per document, page, piece or passage of the whole table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelab.llm import (embedding_whitening, html_text, license_scan, near_dedup, packing, quality_rules,
                          sentencepiece_codec, toxicity, url_filter, warc)
from drivelab.llm.text import bound_batches
from drivelab.session import ensure_checkpoint_dir, output_path

# Hosts and paths with a verdict of their own; the longest that fits a URL decides.
SITE_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
              ("block", "net/fr/"))
# A text fails before any learned rule if it is short or repeats itself.
BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels no classifier sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; the classifier is trained without the held-out fifth."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       toxicity.toxicity_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page's URL: by site, else by unwanted words in its host."""
    rules = [url_filter.site_rule(*rule) for rule in SITE_RULES] + [
        url_filter.host_word_rule("block", word) for word in url_filter.BLOCKED_HOST_WORDS]
    judged = url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules)
    by_site = F.col("rule_rank") == 1
    return judged.select("page_id", "host", "path", F.when(by_site, F.col("rule")).alias("rule"), "verdict",
                         F.when(~by_site, F.col("rule")).alias("host_word"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the base limits and the learned rules."""
    docs = _table(spark, data_dir, "documents")
    rules = quality_rules.learn(docs, _table(spark, data_dir, "labels"))
    counted = quality_rules.with_counts(docs.select("doc_id", "text")).select(
        "*", F.expr(BASE_FAILED).alias("base_failed"), quality_rules.verdict(rules).alias("failed_rule"))
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                          (~F.col("base_failed") & F.col("failed_rule").isNull()).alias("kept"), "failed_rule")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 4096 tokens."""
    ensure_checkpoint_dir(spark)
    pieces = packing.tokenize(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).checkpoint()
    return packing.pack(pieces, ["doc_id", "piece"])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = html_text.with_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files in a new folder, and list the records read back from them."""
    pages = _table(spark, data_dir, "pages")
    path = output_path(spark, "page_archive", uuid.uuid4().hex)
    warc.write_warc(pages, path)
    kind = pages.schema["page_id"].dataType
    return warc.read_warc(spark, path, payload=False).select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.col("refers_to").cast(kind).alias("refers_to"), "url", "intact")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one of each group to keep."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, their agreement with the original library, and whether they decode to the text."""
    docs, path = _table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model")
    back = sentencepiece_codec.decode(sentencepiece_codec.encode(docs, path), path, "decoded").select(
        "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"), "parity", F.sha1("decoded").alias("sha1"))
    own = docs.select("doc_id", F.sha1(F.coalesce("text", F.lit(""))).alias("own"))
    return back.join(own, "doc_id").select("doc_id", "n_tokens", "ids_crc32", "parity",
                                           (F.col("sha1") == F.col("own")).alias("exact"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    found = license_scan.with_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
                        F.col("license_score").alias("score"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight directions in which all of them vary most, each scaled to unit variance."""
    return embedding_whitening.whiten(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), components=8)
