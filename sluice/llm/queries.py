"""Jobs over the text tables of a folder; each takes ``(spark, tables_dir)`` and returns a DataFrame.

Tokenizer files are looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontaminate, html_text, importance, language_id, outliers, packing, repeats, simhash, surrogates, word_bpe

#: The share of documents that importance resampling draws.
RESAMPLED_SHARE = 0.8


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def surrogate_key() -> bytes:
    """The secret from which surrogates are drawn: ``SURROGATE_KEY``, or a fixed one for trial runs."""
    return os.environ.get("SURROGATE_KEY", "trial key").encode()


def held_out() -> Column:
    """Documents that no language model learns from: a third, by the checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return surrogates.pseudonymise(_table(spark, tables_dir, "documents").select("doc_id", "text"), surrogate_key())


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, place and score."""
    return decontaminate.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def documents_like_good_ones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every document for a corpus like those labelled good and not toxic, and which are drawn."""
    good = _table(spark, tables_dir, "labels").filter("quality = 1 and toxic = 0")
    return importance.resample(_table(spark, tables_dir, "documents"), good, RESAMPLED_SHARE)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from two thirds of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = language_id.identify(docs, language_id.fit(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_rejected")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is usual for its language and source."""
    return outliers.quality(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as training sequences of power-of-two length, with a checksum of their ids."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has: word counts and the checksum of what stays."""
    kept = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")


def documents_through_word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word-level tokens, counted, and checksums of their ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = _table(spark, tables_dir, "documents").select("doc_id", word_bpe.encode(F.col("text"), path).alias("ids"))
    decoded = encoded.withColumn("decoded", word_bpe.decode(F.col("ids"), path))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
