import json

import pytest

from millrace.operators import cdc, changelog
from millrace.operators.decoding import ACCEPTED, Field
from tests.support import create_df, get_physical_plan, rows


@pytest.fixture(scope="module")
def log(spark):
    return create_df(
        spark,
        "key string, log_offset bigint, partition_no int, a string, b int",
        [
            ("changed", 2, 1, None, 2),
            ("changed", 2, 0, "", None),
            ("changed", 1, 7, "first", 1),
            ("deleted", 3, 0, "x", None),
            ("deleted", 4, 0, None, None),
            ("back", 6, 0, "again", None),
            ("back", 5, 0, None, None),
        ],
    )


def test_latest_rows_keep_nulls_but_latest_values_skip_them(log):
    changed_df = changelog.lookup(log, key="changed")
    assert rows(changelog.get_latest_rows(changed_df, ["key"]), "a", "b") == [(None, 2)]
    assert rows(changelog.get_first_rows(changed_df, ["key"]), "a", "b") == [
        ("first", 1)
    ]
    assert rows(
        changelog.get_latest_values(changed_df, ["key"], ["a", "b"]), "a", "b"
    ) == [("", 2)]


def test_merging_partial_latest_values_matches_full_aggregation(log):
    def aggregate_latest(df):
        return changelog.get_latest_values(df, ["key"], ["a", "b"])

    partials_df = aggregate_latest(log.filter("partition_no = 0")).union(
        aggregate_latest(log.filter("partition_no != 0"))
    )
    merged_df = changelog.merge_latest_values(partials_df, ["key"], ["a", "b"])
    expected = [("back", "again", None), ("changed", "", 2), ("deleted", "x", None)]
    assert (
        rows(merged_df, "key", "a", "b")
        == rows(aggregate_latest(log), "key", "a", "b")
        == expected
    )


def test_compaction_honours_deletes_and_is_idempotent(log):
    compacted_df = changelog.compact(log, ["key"], "a")
    assert rows(compacted_df, "key", "a") == [("back", "again")]
    assert rows(changelog.compact(compacted_df, ["key"], "a")) == rows(compacted_df)


def test_top_n_rows_are_limited_before_shuffle(log):
    top_n_df = changelog.get_top_n_rows(
        log, ["key"], ["log_offset DESC", "partition_no"], 2, "place"
    )
    assert rows(top_n_df.filter("key = 'changed'"), "place", "partition_no") == [
        (1, 0),
        (2, 1),
    ]
    assert "Partial" in get_physical_plan(top_n_df).partition("Exchange")[2]


def test_merge_upserts_entire_rows(spark):
    target = create_df(
        spark, "id int, name string", [(1, None), (2, "two"), (3, "three")]
    )
    source = create_df(
        spark, "name string, id int", [(None, 2), ("three", 3), (None, 4)]
    )
    assert rows(changelog.merge(target, source, ["id"])) == [
        (1, None, "kept"),
        (2, None, "updated"),
        (3, "three", "updated"),
        (4, None, "inserted"),
    ]


def envelope(op, lsn, before=None, after=None):
    return json.dumps(
        {"op": op, "source": {"lsn": lsn}, "before": before, "after": after}
    )


def make_change_events(spark, *envelopes):
    log_rows = [(offset, 0, text) for offset, text in enumerate(envelopes)]
    records_df = create_df(
        spark, "log_offset bigint, partition_no int, envelope string", log_rows
    )
    return cdc.parse_change_events(records_df, [Field("id", "bigint"), Field("name")])


def test_redelivered_insert_does_not_restore_deleted_row(spark):
    insert = envelope("c", 1, after={"id": 1, "name": "gone"})
    changes = make_change_events(
        spark,
        insert,
        envelope("d", 2, before={"id": 1}),
        envelope("d", 3, before={"id": 2}),
        envelope("c", 4, after={"id": 2, "name": "back"}),
        envelope("u", 5, after={"id": 2**40}),
        insert,
    )
    assert rows(cdc.apply_changes(changes)) == [(2, "back"), (2**40, None)]
    assert cdc.deduplicate_events(changes).count() == 5


def test_malformed_envelopes_are_rejected(spark):
    # Synthetic envelopes, each malformed in one way.
    changes = make_change_events(
        spark,
        None,
        envelope("c", 1, after={"id": 1})[:-1],
        '{"ts_ms": 5}',
        envelope("t", 1, after={"id": 1}),
        envelope("c", "1", after={"id": 1}),
        envelope("d", 1, after={"id": 1}),
    )
    assert changes.filter(ACCEPTED).isEmpty() and changes.count() == 6


def test_changed_columns_comparison_is_case_sensitive_and_null_safe(spark):
    pairs = [({"name": "a"}, {"name": "A"}), ({"name": ""}, {}), ({"name": None}, {})]
    envelopes = (
        envelope("u", lsn, before, {"id": 1, **after})
        for lsn, (before, after) in enumerate(pairs)
    )
    updates = make_change_events(spark, *envelopes)
    assert rows(cdc.changed_columns(updates, ["name"], "lsn")) == [
        (0, "name", "a", "A"),
        (1, "name", "", None),
    ]
