"""Jobs that run each operator with its production settings on a folder of corpus tables.

The folder contains ``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id, quality,
toxic)``, ``pages(page_id, url, html)`` and ``embeddings(vec_id, embedding, label)``, each as the
file or folder ``<name>.parquet``. The classifiers mark one fold of the documents as ``held_out`` and
exclude its labels from training, so their accuracy can be evaluated from their output.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import packing, pieces, warc
from millrace.llm.arrays import from_list_array, split
from millrace.llm.compression import CompressionClassifier
from millrace.llm.frames import with_arrow_columns, repartition_if_small
from millrace.llm.language import LanguageIdentifier
from millrace.llm.learning import in_fold
from millrace.llm.near_duplicates import near_duplicate_groups
from millrace.llm.personal_data import KINDS, PersonalDataDetector
from millrace.llm.quality_rules import score_by_rules
from millrace.llm.similar_vectors import similar_vector_groups
from millrace.llm.toxicity import ToxicityClassifier
from millrace.session import configure
from millrace.storage import create_scratch_folder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``name`` from ``folder``."""
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(
    spark: SparkSession, data: str, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by 5-word shingle similarity, and flag the one to keep."""
    return near_duplicate_groups(read_corpus_table(spark, data, "documents"), threshold)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float, *extra_columns: str | Column
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_columns
    )


def toxicity_scores(
    spark: SparkSession, data: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for toxicity, and report its nearest labelled example."""
    docs = read_corpus_table(spark, data, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = ToxicityClassifier.fit(
        docs, read_corpus_table(spark, data, "labels").filter(~held_out)
    )
    nearest = F.get("evidence", 0)
    evidence = nearest.doc_id.alias("nearest_example"), nearest.cosine.alias(
        "nearest_cosine"
    )
    return _select_predictions(
        model.score(repartition_if_small(docs)), held_out, threshold, *evidence
    )


def personal_data_spans(spark: SparkSession, data: str) -> DataFrame:
    """List the PII spans in every document, with counts and a hash of the pattern matches."""
    docs = repartition_if_small(read_corpus_table(spark, data, "documents"))
    detections = PersonalDataDetector.fit(docs).find(docs)

    def format_spans(column: str) -> Column:
        formatted = F.transform(
            column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data: str, folder: str | None = None
) -> DataFrame:
    """Write pages to WARC files in ``folder``, duplicate payloads as revisits, and read them back."""
    records = warc.to_records(read_corpus_table(spark, data, "pages"))
    folder = folder or create_scratch_folder(spark, "warc").path
    archives = warc.write_archives(warc.to_chunks(records), folder)
    return warc.summarise_records(warc.read_chunks(archives)).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
        "verified",
    )


def rule_quality(spark: SparkSession, data: str) -> DataFrame:
    """Flag documents as kept if they pass the quality rules and are not too short or repetitive."""
    scored = score_by_rules(
        repartition_if_small(read_corpus_table(spark, data, "documents"))
    )
    return scored.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        "NOT base_failed AND quality_probability >= 0.5 AS kept",
        "quality_probability",
        "rules_against",
    )


def piece_round_trip(
    spark: SparkSession, data: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash both outputs so that runs can be compared."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizers)
    encoded = pieces.encode(
        repartition_if_small(read_corpus_table(spark, data, "documents")), model_path
    )

    def hash_token_ids(id_lists: pa.Array) -> list[list[str]]:
        ids, counts = from_list_array(id_lists)
        return [
            [
                hashlib.sha256(row).hexdigest()
                for row in split(ids.astype("<u4"), counts)
            ]
        ]

    decoded = pieces.decode(encoded, model_path).withColumn(
        "decoded", F.sha2("decoded", 256)
    )
    return with_arrow_columns(
        decoded, F.col("ids"), "ids_sha256 string", hash_token_ids
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids_sha256",
        "decoded AS decoded_sha256",
    )


def pack_documents(
    docs: DataFrame, tokenizers: str | None = None, keep_ids: bool = False
) -> DataFrame:
    """Return each document chunk's position in the packed sequences and a checksum of its token ids.

    With ``keep_ids``, each chunk also includes its ``ids``, which ``packing.to_sequences`` requires.
    """
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizers)
    chunks = packing.tokenize_and_split(
        repartition_if_small(docs), tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    metadata_columns = [
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
    ]
    if keep_ids:
        return packing.pack_with_ids(
            chunks.select(*metadata_columns, "ids"), SEQUENCE_TOKENS
        )
    return packing.pack(chunks.select(*metadata_columns), SEQUENCE_TOKENS)


def packed_documents(
    spark: SparkSession, data: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return pack_documents(read_corpus_table(spark, data, "documents"), tokenizers)


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """Predict the language of every document, and flag low-confidence predictions as rejected."""
    docs = repartition_if_small(read_corpus_table(spark, data, "documents"))
    held_out = in_fold("doc_id", 3, 1)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_embeddings(
    spark: SparkSession, data: str, threshold: float = 0.93
) -> DataFrame:
    """Group embeddings within each label by cosine similarity, and flag the one to keep."""
    return similar_vector_groups(
        read_corpus_table(spark, data, "embeddings"), threshold
    )


def compression_quality(
    spark: SparkSession, data: str, threshold: float = 0.5
) -> DataFrame:
    """Score every document by whether it compresses more like the good or the bad examples."""
    docs = read_corpus_table(spark, data, "documents")
    held_out = in_fold("doc_id", 3, 1)
    labels = read_corpus_table(spark, data, "labels")
    model = CompressionClassifier.fit(docs, labels.filter(~held_out))
    return _select_predictions(
        model.score(repartition_if_small(docs)), held_out, threshold, "compression_gain"
    )
