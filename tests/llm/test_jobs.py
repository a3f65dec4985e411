"""Integration tests for the LLM jobs and the corpus pipeline, run against the test tables."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from millrace.__main__ import main
from millrace.llm import expected_sql, jobs, packing
from millrace.llm.personal_data import KINDS
from millrace.plans.catalog import get_module_jobs
from millrace.storage import store
from tests.llm import test_near_duplicates, test_personal_data, test_quality_rules
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    query_corpus,
    with_conflicting_columns,
)
from tests.llm.test_packing import count_contiguous_sequences
from tests.llm.test_warc import digest
from tests.support import (
    assert_tables_equal,
    create_df,
    get_main_tables_dir,
    rows,
    tables,
)

LANGUAGE = "if(text IS NULL, 'und', lang)"


@pytest.fixture(scope="module")
def data():
    return get_main_tables_dir()


def query_as_dict(data, sql):
    return dict(zip(*query_corpus(data, f"{sql} ORDER BY 1").to_pydict().values()))


@pytest.fixture(scope="module")
def texts(data):
    return query_as_dict(data, "SELECT doc_id, coalesce(text, '') FROM documents")


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_documents, jobs.near_duplicate_embeddings]
)
def test_near_duplicate_jobs_match_reference_sql(spark, data, job):
    assert_tables_equal(
        job(spark, data),
        query_corpus(data, getattr(expected_sql, job.__name__.upper())),
    )


@pytest.mark.parametrize(
    ("job", "answer", "truth", "fold", "least"),
    [
        (jobs.toxicity_scores, "predicted", "toxic FROM labels", (4, 2), 0.93),
        (jobs.compression_quality, "predicted", "quality FROM labels", (3, 1), 0.96),
        (
            jobs.document_languages,
            "lang_pred",
            f"{LANGUAGE} FROM documents",
            (3, 1),
            0.98,
        ),
    ],
)
def test_classifiers_meet_min_accuracy_on_held_out_fold(
    spark, data, texts, job, answer, truth, fold, least
):
    ground_truth = query_as_dict(data, f"SELECT doc_id, {truth}")
    actual = rows(job(spark, data), "doc_id", "held_out", answer)
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1])
        for doc_id in texts
    ]
    assert [row[:2] for row in actual] == expected_split
    is_correct = [
        ground_truth[doc_id] == prediction
        for doc_id, held_out, prediction in actual
        if held_out and ground_truth.get(doc_id) is not None
    ]
    assert np.mean(is_correct) >= least


@pytest.mark.parametrize(
    ("job", "fold"),
    [(jobs.toxicity_scores, "4 = 2"), (jobs.compression_quality, "3 = 1")],
)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, job, fold):
    source_dir = tables("sf0.001")
    flipped_label_exprs = (
        f"if(crc32(string(doc_id)) % {fold}, 1 - {label_col}, {label_col}) AS {label_col}"
        for label_col in ("quality", "toxic")
    )
    labels_df = spark.read.parquet(f"{source_dir}/labels.parquet").selectExpr(
        "doc_id", *flipped_label_exprs
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{source_dir}/documents.parquet")
    assert rows(job(spark, str(tmp_path))) == rows(job(spark, source_dir))


def test_pii_spans_match_brute_force(spark, data, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = test_personal_data.find_pii_brute_force(text)
        serialized = ",".join(
            f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans
        )
        expected.append(
            (
                doc_id,
                *map(serialized.count, KINDS),
                sha256(serialized.encode()),
                serialized,
            )
        )
    assert rows(jobs.personal_data_spans(spark, data)) == expected


def test_every_page_is_archived(spark, data):
    payloads = query_as_dict(
        data, "SELECT page_id, encode(coalesce(html, '')) FROM pages"
    )
    actual = rows(
        jobs.archived_pages(spark, data), "page_id", "payload_bytes", "payload_digest"
    )
    assert actual == [
        (page_id, len(html), digest(html)) for page_id, html in payloads.items()
    ]


def test_quality_rules_match_brute_force_counts_and_labels(spark, data, texts):
    result_df = jobs.rule_quality(spark, data)
    expected = [
        (doc_id, *test_quality_rules.compute_metrics_brute_force(text))
        for doc_id, text in texts.items()
    ]
    assert rows(result_df, "doc_id", *test_quality_rules.COUNT_COLUMNS) == expected
    labels = query_as_dict(
        data, "SELECT doc_id, quality = 1 FROM labels WHERE quality IS NOT NULL"
    )
    predictions = rows(result_df.filter("NOT base_failed"), "doc_id", "kept")
    assert (
        np.mean(
            [
                labels[doc_id] == is_kept
                for doc_id, is_kept in predictions
                if doc_id in labels
            ]
        )
        > 0.98
    )


def test_token_digests_match_sentencepiece(spark, data, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        jobs.resolve_tokenizer_path("piece_bpe_32k.model")
    )
    encoded = tokenizer.encode(list(texts.values()), add_bos=True, add_eos=True)
    assert rows(jobs.piece_round_trip(spark, data)) == [
        (
            doc_id,
            len(token_ids),
            sha256(np.array(token_ids, "<u4")),
            sha256(tokenizer.decode(token_ids).encode()),
        )
        for doc_id, token_ids in zip(texts, encoded)
    ]


def test_packs_all_tokens_into_near_minimal_sequence_count(spark, data, texts):
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for n, chunk in enumerate(
            np.split(token_ids, range(4096, len(token_ids), 4096))
        ):
            expected.append((doc_id, n, 4096 * n, len(chunk), zlib.crc32(chunk)))
    packed_df = jobs.packed_documents(spark, data)
    assert rows(packed_df.drop("sequence_id", "offset")) == expected
    assert (
        count_contiguous_sequences(packed_df, 4096)
        < sum(row[3] for row in expected) / 4096 + 2
    )


def test_each_stage_processes_previous_stage_output(spark):
    data = tables("sf0.001")
    docs_df = jobs.read_corpus_table(spark, data, "documents")
    edge_case_rows = [
        (1000 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = docs_df.union(docs_df.filter("doc_id < 20")).union(
        create_df(spark, docs_df.schema.toDDL(), edge_case_rows)
    )
    results = [
        with_conflicting_columns(
            docs_df, "score", "rejected", "kept", "spans", "length"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], data)))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    _, quality_filtered, language_filtered, deduplicated, redacted = (
        rows(df, "doc_id", "text") for df in results[:-1]
    )

    labels = query_as_dict(data, "SELECT doc_id, quality FROM labels")
    assert (
        np.mean(
            [
                (doc_id in dict(quality_filtered)) == label
                for doc_id, label in labels.items()
            ]
        )
        > 0.95
    )
    assert set(language_filtered) < set(quality_filtered) and all(
        doc_id >= 1000 for doc_id, _ in set(quality_filtered) - set(language_filtered)
    )
    groups = test_near_duplicates.brute_force_deduplicate(
        [text for _, text in language_filtered], 80
    )
    assert (
        deduplicated
        == [row for row, group in zip(language_filtered, groups) if group[3]]
        != language_filtered
    )
    for (_, before), (_, after) in zip(deduplicated, redacted, strict=True):
        assert (before != after) == bool(
            test_personal_data.find_pii_brute_force(before)
        )
        assert not test_personal_data.find_pii_brute_force(after)
    assert results[-2].filter("n_chars != length(text)").isEmpty()
    assert rows(results[-1].filter("piece = 0"), "doc_id") == [
        row[:1] for row in redacted
    ]


def test_final_stage_preserves_all_tokens_in_sequences(spark, data):
    records = [
        (1, "one two " * 3000),
        (2, "same"),
        (2, "same"),
        (2, "same id"),
        (None, None),
    ]
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in records:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = np.split(token_ids, range(4096, len(token_ids), 4096))
        expected += [(doc_id, chunk.tobytes()) for chunk in chunks]
    _, stage = corpus_pipeline.STAGES[-1]
    sequences_df = packing.to_sequences(
        stage(spark, create_df(spark, DOCUMENT_SCHEMA, records), data)
    )
    actual = []
    for _, token_ids, doc_ids, offsets in rows(sequences_df):
        assert len(token_ids) <= 4 * 4096
        actual += zip(
            doc_ids, map(bytes, np.split(np.frombuffer(token_ids, "<u4"), offsets[1:]))
        )
    assert Counter(actual) == Counter(expected)


def test_pipeline_handles_empty_tables(spark, data, tmp_path):
    for name in ("documents", "labels"):
        jobs.read_corpus_table(spark, data, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
    assert rows(jobs.toxicity_scores(spark, str(tmp_path))) == []


def test_cli_lists_all_jobs(capsys):
    main(["list"], get_module_jobs(jobs))
    assert len(capsys.readouterr().out.splitlines()) == 10
