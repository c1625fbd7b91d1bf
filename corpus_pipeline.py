"""Prepare a document corpus for training, from raw documents to token files.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns a table that is written before the next step reads it; all but the last
keep the columns of ``documents``. ``run`` applies them to the ``documents`` table
of a data folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.decontaminate import find_benchmark_copies
from cardwatch.llm.language import UNKNOWN, fit_language_model, language_of
from cardwatch.llm.queries import TOKENIZER_FILE
from cardwatch.llm.simhash import near_duplicates
from cardwatch.llm.source_mix import mixed_documents
from cardwatch.llm.token_planes import document_checksums, read_documents, write_token_planes
from cardwatch.runtime import join_small, new_folder, stored


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told. Those without any letter go, null
    texts included. Without labelled rows no language can be learned, and every
    document with a letter stays."""
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    return docs.where(language_of(docs, "text", model)["lang_pred"] != UNKNOWN)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate group.
    Repeated rows of one ``doc_id`` all stay or go. Of a group whose rows all lack
    a ``doc_id``, one row stays."""
    stand_in = F.xxhash64("text", F.lit("no doc_id"))
    unnamed = docs.where("doc_id is null").select(F.struct("*").alias("row"), stand_in.alias("stand_in")).dropDuplicates(["stand_in"])
    groups = near_duplicates(docs.select(F.coalesce("doc_id", stand_in).alias("doc_id"), "text"), words=4, max_bits=4)
    marked = groups.join(unnamed.select(F.col("stand_in").alias("doc_id"), F.lit(True).alias("unnamed")), "doc_id", "left")
    marked = stored(marked.select("component_id", "doc_id", F.coalesce("unnamed", F.lit(False)).alias("unnamed")), "groups")
    kept = marked.groupBy("component_id").agg(F.min(F.struct("unnamed", "doc_id")).alias("first")).select("first.*")
    # The documents that go are fewer than those that stay, so their ids rather than
    # all texts are moved.
    gone = stored(marked.where("not unnamed").select("doc_id").distinct().join(kept.where("not unnamed"), "doc_id", "left_anti"), "copies")
    named = join_small(docs.where("doc_id is not null"), gone, "doc_id", "left_anti")
    others = unnamed.join(kept.where("unnamed").select(F.col("doc_id").alias("stand_in")), "stand_in", "left_semi")
    return named.select(docs.columns).unionByName(others.select("row.*"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    # Rows without a doc_id are told apart by their text.
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.sha2("text", 256)))
    copies = find_benchmark_copies(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    found = stored(copies.select(F.col("doc_id").alias("key")).distinct(), "copies")
    return docs.select(F.struct("*").alias("row"), key.alias("key")).join(found, "key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that a mix of the sources at weights 5, 2, 1 takes, once for
    each time it takes them."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as token planes; return position, number of ids and
    checksum of each document as read back."""
    path = new_folder(docs, "token-planes")
    write_token_planes(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return document_checksums(read_documents(spark, path))


STAGES = [
    ("languages", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("source_mix", mix_sources),
    ("token_planes", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
