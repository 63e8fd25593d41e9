"""From raw documents to token ids: the stages of the training-corpus pipeline.

Each stage takes (spark, docs, tables_dir) and returns what it keeps; all
but the last return the columns of ``documents``.  Between stages the rows
are written as Parquet in the shared folder, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm import bpe, decontamination, language_id, ngram_join, secret_scan
from tasador.llm.queries import token_ranks
from tasador.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit none of the learned languages."""
    model = language_id.train(docs.where(~language_id.held_out(F.col("doc_id"))))
    return language_id.identify(docs, model).where("not rejected").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return ngram_join.one_per_class(docs).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Blank out secrets in the texts; every document stays."""
    models = secret_scan.train_models(secret_scan.labelled_samples(docs))
    return secret_scan.redact(secret_scan.scan(docs, models)).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, lang, source, n_tokens and the token ids."""
    rows = bpe.encode(docs.select("doc_id", "lang", "source", "text"), token_ranks()).drop("text")
    return rows.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language ID", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
