"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.bounded_kmeans import cluster_vectors
from cardwatch.llm.decontaminate import find_benchmark_copies
from cardwatch.llm.hash_index import nearest_vectors
from cardwatch.llm.language import fit_language_model, language_of
from cardwatch.llm.metric_tree import largest_products
from cardwatch.llm.periodic_runs import collapse_runs
from cardwatch.llm.repeats import remove_repeats
from cardwatch.llm.simhash import near_duplicates
from cardwatch.llm.source_mix import mix_report
from cardwatch.llm.token_planes import document_checksums, read_documents, write_token_planes
from cardwatch.llm.toxicity import fit_toxicity, toxicity_of
from cardwatch.llm.url_rules import judge_urls
from cardwatch.llm.warc import derive_records
from cardwatch.runtime import new_folder

TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def _fold(parts: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def token_planes(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token planes and return what the files hold:
    position, number of ids and checksum of each document."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    path = new_folder(docs, "token-planes")
    write_token_planes(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return document_checksums(read_documents(spark, path))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a third of them is held out of fitting."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text", "lang").withColumn("held_out", F.coalesce(_fold(3) == 1, F.lit(False)))
    model = fit_language_model(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_of(docs, "text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicates(_table(spark, data_dir, "documents", "doc_id", "text"), words=4, max_bits=4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources at weights 5, 2, 1 takes of each document."""
    return mix_report(_table(spark, data_dir, "documents", "doc_id", "text", "source"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL rules on each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, data_dir, "pages", "page_id", "url"), rules)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; a fifth of them is held out of fitting."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text").withColumn("held_out", F.coalesce(_fold(5) == 0, F.lit(False)))
    labels = _table(spark, data_dir, "labels", "doc_id", "toxic").where("toxic is not null")
    model = fit_toxicity(docs.where(~F.col("held_out")).join(labels, "doc_id"))
    scored = docs.select("doc_id", "held_out", toxicity_of(docs, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited."""
    return find_benchmark_copies(_table(spark, data_dir, "documents", "doc_id", "text"), _table(spark, data_dir, "benchmark", "item_id", "text"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = _table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def web_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and text records derived from all pages."""
    return derive_records(_table(spark, data_dir, "pages", "page_id", "url", "html"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occurred before."""
    return remove_repeats(_table(spark, data_dir, "documents", "doc_id", "text")).drop("kept")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each of ``doc_id, text``, the longest run, and hashes
    of all runs and of the text with each run collapsed to its first period."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    found = collapse_runs(docs).withColumn("longest", longest)
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _whole(factor: int) -> Column:
    """Components of ``embedding`` times ``factor``, rounded down. Those that aren't
    finite stay."""

    def scaled(x: Column) -> Column:
        x = x.cast("double") * factor
        return F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x)

    return F.transform("embedding", scaled)


def largest_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, in 256ths."""
    vectors = _table(spark, data_dir, "embeddings", "vec_id", "embedding").select("vec_id", _whole(256).alias("embedding"))
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def embedding_clusters(spark: SparkSession, data_dir: str, clusters: int = 16, rounds: int = 3) -> DataFrame:
    """Clusters of all embeddings of 64 components, in 64ths. They start from vectors
    chosen by a hash of their ids."""
    finite = "size(embedding) = 64 and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = _table(spark, data_dir, "embeddings", "vec_id", "embedding").where(finite).select("vec_id", _whole(64).alias("vector"))
    chance = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    start = np.array([r["vector"] for r in vectors.orderBy(chance, "vector").limit(clusters).collect()])
    return cluster_vectors(vectors, start, rounds)
