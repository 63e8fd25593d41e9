"""Corpus jobs: functions of a session and the folder that holds the tables ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm import bpe, decontamination, fingerprints, html_extract, language_id, license_scan, merkle, negative_mining, ngram_join, secret_scan, toxicity, url_filter, warc
from tasador.session import scratch_path

#: Host rules of the URL job; the longest that fits decides.
HOST_RULES = (
    url_filter.Rule("net/", "block"),
    url_filter.Rule("example.net/en/", "allow"),
    url_filter.Rule("example.com/de/", "block"),
    url_filter.Rule("org/fr/", "allow"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The multilingual byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return bpe.parse_ranks(lines)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """I-Match fingerprints of every document and of a half-replaced copy of it."""
    return fingerprints.compare_with_edits(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_extract.extract(pages, html_extract.train(spark)).drop("html")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain, word for word or edited."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    ranks = token_ranks()
    encoded = bpe.encode(_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids"
    )
    return bpe.decode(encoded, ranks).withColumn("decoded_sha256", F.sha2(F.col("decoded").cast("binary"), 256)).drop("decoded")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of passwords, keys and other secrets in every document."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan(documents, secret_scan.train_models(secret_scan.labelled_samples(documents))).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.BASE_PATTERNS]
    listed = secret_scan.span_list(base)
    return found.select("doc_id", *counts, F.sha2(listed.cast("binary"), 256).alias("base_sha256"), secret_scan.span_list(F.col("secrets")).alias("spans"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return ngram_join.near_duplicate_classes(_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return license_scan.scan_licenses(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), HOST_RULES).drop("url")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, from models that never saw the held-out quarter."""
    documents = _table(spark, tables_dir, "documents")
    held_out = language_id.held_out(F.col("doc_id"))
    model = language_id.train(documents.where(~held_out))
    return language_id.identify(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text", "rejected")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and list the records read back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    records = warc.read_archives(spark, path, payload=False)
    return records.where("error is null").select(
        warc.page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.page_number("refers_to").alias("refers_to")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the labels of the held-out fifth."""
    held_out = toxicity.held_out(F.col("doc_id"))
    documents = _table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    model = toxicity.train(documents.where("not held_out"), _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score(documents, model).select("doc_id", "held_out", "score", "predicted", "toxic_sentences")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proofs of all documents, and whether they show that a third of the texts was changed afterwards."""
    documents = _table(spark, tables_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    leaves = documents.select("doc_id", "lang", merkle.row_digest([F.col(c) for c in columns]).alias("leaf"), merkle.row_digest([*map(F.col, columns[:-1]), changed]).alias("leaf_found"))
    proven = merkle.manifest(leaves, "leaf", ["doc_id"], "lang")
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    found = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), merkle.fold(F.col("leaf_found"), F.col("proof")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, from all vectors, with one label in seven moved on by one."""
    vectors = _table(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negative_mining.mine(vectors.select("vec_id", "embedding", moved.alias("label")), F.col("vec_id") % 100 == 0)
