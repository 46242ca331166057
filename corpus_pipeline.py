"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes
the full output of the previous stage. All but the last preserve the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.decontamination import drop_contaminated
from demandcast.llm.language import fit_language_model, keep_known_languages
from demandcast.llm.packing import pack_documents
from demandcast.llm.pii import fit_tagger, redact
from demandcast.llm.pii_examples import build_synthetic_examples
from demandcast.llm.queries import CONTEXT_TOKENS, TOKENIZER
from demandcast.llm.simhash import drop_near_duplicates
from demandcast.llm.tables import read_corpus_table, read_documents, write_and_reload
from demandcast.llm.tokenizing import TokenizerFile


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or match no language learned from the ``lang`` labels."""
    return keep_known_languages(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each SimHash cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``."""
    redacted_df = redact(docs, fit_tagger(build_synthetic_examples(spark)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return pack_documents(docs, TokenizerFile.read(TOKENIZER), CONTEXT_TOKENS)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), name)
    return docs
