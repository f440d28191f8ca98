"""A training corpus from raw documents, in stages that are each written and read again.

Documents in no known language go, then all but one of each group of near duplicates, then those that
hold benchmark items. Personal data is replaced, and what is left becomes training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontaminate, language_id, packing, simhash, surrogates
from sluice.llm.queries import default_tokenizer, held_out, surrogate_key
from sluice.session import stage


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is near enough to a language of the labelled ones."""
    found = language_id.identify(docs, language_id.fit(docs.filter(~held_out())))
    return found.filter("not lang_rejected").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; rows without an id stay."""
    groups = simhash.near_duplicates(docs)
    copies = stage(groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("copy")).distinct(), "copies")
    return docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    replaced = surrogates.pseudonymise(docs, surrogate_key())
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of power-of-two length, none across documents."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stage's sequences; every stage's result is kept in the session's shared folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), f"corpus-{name}")
    return docs
