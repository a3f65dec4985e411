"""Compare jobs that have no SQL equivalent with Python reference implementations on the same tables."""

import csv
import io
import json
import re
import struct
from fnmatch import fnmatchcase

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError

from millrace.plans.topics.contents import PERSON_SCHEMAS
from tests.plans.expectations import JOBS
from tests.support import sort_nulls_first, get_main_tables_dir, query_duckdb, rows


@pytest.fixture(scope="module")
def data():
    return get_main_tables_dir()


def read_landed_files(data, glob):
    files = query_duckdb(
        data, "FROM landed_files ORDER BY modified_at, file_path"
    ).to_pylist()
    matching_files = (file for file in files if fnmatchcase(file["file_path"], glob))
    return {file["file_path"]: file["file_bytes"].decode() for file in matching_files}


def parse_csv_rows(text):
    return [
        row for row in csv.reader(io.StringIO(text, newline=""), strict=True) if row
    ]


def test_spool_csv_ingest_matches_csv_module(spark, data):
    columns = ["sensor_id", "reading_time", "reading_type", "reading_value", "note"]
    expected = []
    for path, text in read_landed_files(data, "spool/*.csv").items():
        try:
            header, *data_rows = parse_csv_rows(text) or [columns]
        except csv.Error:
            continue
        if sorted(header) == sorted(columns) and all(
            len(row) == 5 for row in data_rows
        ):
            key = re.match("[0-9]*", path.rpartition("/")[2])[0] or None
            for row_no, row in enumerate(data_rows, start=1):
                cells = (row[header.index(column)] or None for column in columns)
                expected.append((path, row_no, key, *cells))
    assert rows(JOBS["spool_csv_ingest"](spark, data)) == sort_nulls_first(expected)


def test_airports_merge_matches_sequential_upserts(spark, data):
    def parse_coordinate(text):
        return float(text) if re.fullmatch(r"-?[0-9.]+", text) else None

    target = {
        row["iata"]: tuple(row.values())
        for row in query_duckdb(data, "FROM airports").to_pylist()
    }
    merged = {iata: (*row, "kept") for iata, row in target.items()}
    for text in read_landed_files(data, "airports/*.csv").values():
        for iata, *text_fields, latitude, longitude in parse_csv_rows(text)[1:]:
            if iata:
                coordinates = (parse_coordinate(latitude), parse_coordinate(longitude))
                action = "updated" if iata in target else "inserted"
                merged[iata] = (
                    iata,
                    *(value or None for value in text_fields),
                    *coordinates,
                    action,
                )
    assert rows(JOBS["airports_merge"](spark, data)) == sort_nulls_first(
        merged.values()
    )


def avro_value(value):
    if isinstance(value, float):
        return struct.pack("<d", value)
    if isinstance(value, str):
        return avro_value(len(value.encode())) + value.encode()
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = b""
    while zigzag >= 128:
        zigzag, encoded = zigzag // 128, encoded + bytes([128 + zigzag % 128])
    return encoded + bytes([zigzag])


def avro_optional(value):
    return b"\x00" if value is None else b"\x02" + avro_value(value)


def test_encoded_tracking_messages_match_avro_spec(spark, data):
    tracking = query_duckdb(
        data, "SELECT * EXCLUDE (record_ts) FROM vehicle_tracking"
    ).to_pylist()
    expected = [
        (
            partition,
            offset,
            key,
            "0000000001" + b"".join(map(avro_optional, values)).hex(),
        )
        for offset, partition, key, *values in map(dict.values, tracking)
    ]
    assert rows(JOBS["avro_encode_tracking"](spark, data)) == sort_nulls_first(expected)


def get_java_avro_statuses(spark, messages):
    """Yield each message's decode status, using the Java Avro library to read the body."""
    java_avro = spark._jvm.org.apache.avro
    decoder_factory = java_avro.io.DecoderFactory.get()
    readers = {
        schema_id: java_avro.generic.GenericDatumReader(
            java_avro.Schema.Parser().parse(json.dumps(schema))
        )
        for schema_id, schema in PERSON_SCHEMAS.items()
    }
    for message in messages:
        if message is None:
            yield "tombstone"
        elif len(message) < 5 or message[0] != 0:
            yield "bad_frame"
        elif (reader := readers.get(int.from_bytes(message[1:5], "big"))) is None:
            yield "unknown_schema"
        else:
            try:
                reader.read(None, decoder_factory.binaryDecoder(message[5:], None))
                yield "ok"
            except Py4JJavaError:
                yield "bad_body"


def test_person_avro_messages_round_trip(spark, data):
    persons = "topic_records WHERE topic = 'person-avro'"
    sql = f"SELECT partition_no, log_offset, msg_value FROM {persons}"
    messages = sort_nulls_first(
        tuple(row.values()) for row in query_duckdb(data, sql).to_pylist()
    )
    decoded = rows(JOBS["avro_decode_versions"](spark, data))
    assert [row[:2] for row in decoded] == [row[:2] for row in messages]
    statuses = {"ok", "tombstone", "bad_frame", "unknown_schema", "bad_body"}
    assert {row[2] for row in decoded} == statuses
    assert [row[2] for row in decoded] == list(
        get_java_avro_statuses(spark, (row[2] for row in messages))
    )
    for (*_, message), (_, _, status, schema_id, *fields) in zip(messages, decoded):
        n_writer_fields = schema_id + 2 if status == "ok" else 0
        assert fields[n_writer_fields:] == [None] * (5 - n_writer_fields)
        if status == "ok":
            body = [
                *map(avro_value, fields[:3]),
                *map(avro_optional, fields[3:n_writer_fields]),
            ]
            assert message.startswith(schema_id.to_bytes(5, "big") + b"".join(body))


@pytest.fixture(scope="module")
def flights(data):
    """Return the training matrix and holdout rows keyed by (file, line), with the label last."""
    training, holdout = {}, {}
    for path, text in sorted(read_landed_files(data, "flights/flights*.csv").items()):
        for line_no, line in enumerate(re.split(r"\r?\n", text), start=1):
            cells = line.split(",") + [""] * 21
            selected_cells = [
                cells[column_no - 1] for column_no in (4, 16, 19, 20, 21, 15)
            ]
            if all(re.fullmatch("-?[0-9]+", cell) for cell in selected_cells):
                (training if line_no % 4 else holdout)[path, line_no] = list(
                    map(int, selected_cells)
                )
    return np.array(list(training.values()), float), holdout


def solve_elastic_net_exactly(training, alpha, l1_ratio):
    """Return the optimal intercept and weights by solving exactly for every weight sign pattern."""
    centred = training - training.mean(axis=0)
    x, y = centred[:, :-1], centred[:, -1]
    l1_penalty = alpha * l1_ratio
    l2_penalty = alpha * (1 - l1_ratio)

    def solve_for_signs(signs):
        active, weights = signs != 0, np.zeros(5)
        gram = x[:, active].T @ x[:, active] / len(y) + l2_penalty * np.eye(
            active.sum()
        )
        weights[active] = np.linalg.solve(
            gram, x[:, active].T @ y / len(y) - l1_penalty * signs[active]
        )
        return weights

    def objective(w):
        return (
            ((y - x @ w) ** 2).mean() / 2
            + l1_penalty * abs(w).sum()
            + l2_penalty * (w @ w) / 2
        )

    best_weights = min(
        (solve_for_signs(np.array(signs) - 1) for signs in np.ndindex(*[3] * 5)),
        key=objective,
    )
    return (
        training[:, -1].mean() - training[:, :-1].mean(axis=0) @ best_weights,
        best_weights,
    )


def test_model_run_coefficients_and_metrics_match_exact_solution(spark, data, flights):
    training, holdout = flights
    test_set = np.array(list(holdout.values()), float)
    runs = rows(JOBS["flight_delay_model_runs"](spark, data))
    assert [run[:2] for run in runs] == [(0.1, 0.1), (0.2, 0.2), (0.5, 0.5)]
    for alpha, l1_ratio, *actual in runs:
        intercept, weights = solve_elastic_net_exactly(training, alpha, l1_ratio)
        residual = test_set[:, -1] - test_set[:, :-1] @ weights - intercept
        mse = (residual**2).mean()
        metrics = (mse**0.5, abs(residual).mean(), 1 - mse / test_set[:, -1].var())
        assert actual == pytest.approx(
            [len(training), len(test_set), intercept, *weights, *metrics]
        )


def test_predictions_match_exact_solution(spark, data, flights):
    training, holdout = flights
    intercept, weights = solve_elastic_net_exactly(training, 0.5, 0.5)
    actual = rows(JOBS["flight_delay_predictions"](spark, data))
    assert [row[:3] for row in actual] == [
        (*line_key, values[-1]) for line_key, values in holdout.items()
    ]
    expected = [intercept + weights @ values[:-1] for values in holdout.values()]
    assert [row[3] for row in actual] == pytest.approx(expected, abs=1e-6)
