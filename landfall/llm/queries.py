"""Queries that run each operator on the full corpus with its production settings.

The data directory contains the Parquet table ``documents`` and, for two of the queries,
``benchmark`` and ``labels``.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from landfall.llm.decontamination import flag_contamination
from landfall.llm.jaccard_join import join_similar_documents
from landfall.llm.language_id import (
    PREDICTION_FIELDS,
    identify_languages,
    train_language_models,
)
from landfall.llm.line_dedup import remove_similar_lines
from landfall.llm.lm_scoring import score_documents, train_masked_model
from landfall.llm.packing import pack_pieces
from landfall.llm.pseudonyms import pseudonymise
from landfall.llm.quality_rules import apply_cutoffs, calibrate_cutoffs, measure_quality
from landfall.llm.sharding import shuffle_into_shards
from landfall.llm.substring_dedup import remove_repeated_passages
from landfall.llm.tokenizing import tokenize_documents
from landfall.sources.filesystem import child
from landfall.sources.scratch import materialize

log = logging.getLogger(__name__)

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LENGTH = 4096
NUM_SHARDS = 24
# Spark redacts settings with "secret" in their name when it logs the configuration.
SECRET_CONF_KEY = "spark.landfall.pseudonyms.secret"


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(child(data_dir, f"{table}.parquet"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report the removed spans."""
    return remove_repeated_passages(_read_texts(spark, data_dir))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    return build_packing_manifest(_read_texts(spark, data_dir))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents, and list each piece with a checksum in place of its token ids."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces = tokenize_documents(docs, tokenizer_path, END_ID, SEQUENCE_LENGTH).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(pieces, SEQUENCE_LENGTH)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line, and report the removed line numbers."""
    return remove_similar_lines(_read_texts(spark, data_dir))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document."""
    benchmark = read(spark, data_dir, "benchmark")
    return flag_contamination(_read_texts(spark, data_dir), benchmark).drop("text")


def uniform_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 24 equal-count shards; return their positions, sizes and checksums."""
    return shuffle_into_shards(_read_texts(spark, data_dir), NUM_SHARDS).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and links at a Jaccard threshold of 0.8 on 5-word shingles."""
    return join_similar_documents(_read_texts(spark, data_dir)).drop("text")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    docs = read(spark, data_dir).select("doc_id", "text", "lang", _is_held_out())
    models = train_language_models(docs.filter("NOT held_out AND doc_id IS NOT NULL"))
    return identify_languages(docs, models).select(
        "doc_id", "held_out", *PREDICTION_FIELDS
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality signals and filter results, with cutoffs calibrated on per-language labels."""
    docs = read(spark, data_dir).select("doc_id", "lang", "text")
    scored_docs = materialize(measure_quality(docs).drop("text"))
    cutoffs = calibrate_cutoffs(scored_docs, read(spark, data_dir, "labels"))
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_columns = ["base_failed", "kept", "severity", "worst_rule", "cutoff"]
    return apply_cutoffs(scored_docs, cutoffs).select(
        "doc_id", *signal_columns, *result_columns
    )


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = _read_texts(spark, data_dir)
    return score_documents(docs, train_masked_model(docs)).drop("text")


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document with the key configured under ``SECRET_CONF_KEY``."""
    key = spark.conf.get(SECRET_CONF_KEY, None)
    if not key:
        log.warning(
            "%s is not set: with the example key, anyone can undo this", SECRET_CONF_KEY
        )
    return pseudonymise(_read_texts(spark, data_dir), key or "example key")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir).select("doc_id", "text")


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 4 <=> 2 AS held_out")
