"""Predefined corpus queries. Each runs one operator over all documents in a table directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.cluster import new_scratch_path
from demandcast.llm.decontamination import flag_contamination
from demandcast.llm.language import fit_language_model, identify_language
from demandcast.llm.packing import pack_documents
from demandcast.llm.pii import fit_tagger, with_pii_spans
from demandcast.llm.pii_examples import build_synthetic_examples
from demandcast.llm.pii_rules import RULE_KINDS
from demandcast.llm.quality_rules import apply_quality_rules, select_trusted_documents
from demandcast.llm.simhash import near_duplicate_groups
from demandcast.llm.tables import assign_fold, read_corpus_table, read_documents
from demandcast.llm.token_counts import TokenCountCache
from demandcast.llm.token_store import write_token_store
from demandcast.llm.tokenizing import TokenizerFile
from demandcast.llm.toxicity import DEFAULT_THRESHOLD, flag_toxic
from demandcast.llm.weak_labels import classify_quality

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
END_ID = 1


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    benchmark = read_corpus_table(spark, tables_dir, "benchmark")
    return flag_contamination(read_documents(spark, tables_dir), benchmark)


def likelihood_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute text statistics and flag documents similar to those labelled as high quality."""
    docs = read_documents(spark, tables_dir)
    positive_labels = read_corpus_table(spark, tables_dir, "labels").filter(
        "quality = 1"
    )
    return apply_quality_rules(
        docs, select_trusted_documents(docs, positive_labels)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_grams",
        "log_ratio",
    )


TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity. A quarter of the labels are ``held_out`` for evaluation.

    ``predicted`` uses a global threshold, while ``flagged`` uses a per-language threshold.
    """
    held_out = assign_fold(4) == 2
    train_labels = read_corpus_table(spark, tables_dir, "labels").filter(~held_out)
    return flag_toxic(read_documents(spark, tables_dir), train_labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the corpus is ``held_out`` for evaluation."""
    docs = read_documents(spark, tables_dir)
    held_out = assign_fold(5) == 0
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all token ids as raw shards, then fetch each document by key and checksum it."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    output_path = new_scratch_path(spark, "token-store")
    store = write_token_store(docs, output_path, TokenizerFile.read(TOKENIZER), END_ID)
    fetched = store.fetch(docs)
    return fetched.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def weak_label_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score document quality using weak supervision from heuristics, with no labelled examples."""
    predictions = classify_quality(read_documents(spark, tables_dir))
    return predictions.select("doc_id", "score", "kept", "posterior")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's bin and offset."""
    docs = read_documents(spark, tables_dir)
    return pack_documents(docs, TokenizerFile.read(TOKENIZER), CONTEXT_TOKENS)


def cached_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, starting from an empty cache."""
    path = new_scratch_path(spark, "token-counts")
    cache = TokenCountCache(spark, path, TokenizerFile.read(TOKENIZER))
    counts = cache.count_tokens(read_documents(spark, tables_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, tables_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-document counts and a digest of rule-based PII spans, plus all spans as text."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    tagger = fit_tagger(build_synthetic_examples(spark))
    return with_pii_spans(read_documents(spark, tables_dir), tagger).select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in RULE_KINDS),
        F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
