"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory.
Every stage except the last returns the retained rows with the input columns. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.compression import CompressionClassifier
from millrace.llm.frames import filter_documents, repartition_if_small
from millrace.llm.jobs import pack_documents, read_corpus_table
from millrace.llm.language import LanguageIdentifier
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.personal_data import PersonalDataDetector
from millrace.storage import store


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a compression classifier fit on the ``sf_dir`` examples.

    Null and empty texts get a neutral score. If there are no labels, all rows are kept.
    """
    examples, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    classifier = CompressionClassifier.fit(examples, labels)
    return filter_documents(
        repartition_if_small(docs), classifier.score, "score >= 0.5"
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the languages in ``lang``."""
    docs = repartition_if_small(docs)
    return filter_documents(docs, LanguageIdentifier.fit(docs).identify, "NOT rejected")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% similarity of 5-word shingles, keeping one row with the smallest id.

    Texts without words and rows without an id are never treated as duplicates.
    """
    return drop_near_duplicates(docs, threshold=0.8, width=5)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    docs = repartition_if_small(docs)
    redacted = PersonalDataDetector.fit(docs).redact(docs)
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning the token ids, sequence and offset of each chunk.

    ``packing.to_sequences`` merges them into one row per sequence. Null text yields only EOS.
    """
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
