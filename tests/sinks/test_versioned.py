from datetime import datetime, timedelta

import pytest

from millrace.sinks.versioned import VersionedTable
from millrace.storage import StagedOutput
from tests.support import create_df, rows

# Load number -> (day in October, rows).
LOADS = {
    0: (1, [(1, "a"), (1, "a"), (2, "b"), (3, "c")]),
    1: (2, [(2, None), (4, "d"), (3, "x"), (3, "x"), (3, None), (None, "n")]),
    2: (3, [(None, "only rejected")]),
    5: (20, [(1, "a"), (2, "again")]),
}


def make_loads_df(spark, *load_numbers):
    values = [
        (load_no, datetime(2024, 10, LOADS[load_no][0]), *row)
        for load_no in load_numbers or LOADS
        for row in LOADS[load_no][1]
    ]
    return create_df(
        spark, "load_no int, loaded_at timestamp, id bigint, name string", values
    )


def open_versioned_table(folder):
    return VersionedTable(folder, "id bigint, name string", "id")


def history(table):
    columns = (
        "n_source_rows",
        "n_rejected_rows",
        "n_inserted",
        "n_updated",
        "n_table_rows",
    )
    return rows(table.history(), "table_version", *columns)


EXPECTED_LATEST_ROWS = [(1, "a", 5), (2, "again", 5), (3, "c", 0), (4, "d", 1)]
EXPECTED_HISTORY = [
    (0, 4, 0, 3, 0, 3),
    (1, 6, 4, 1, 1, 4),
    (2, 1, 1, 0, 0, 4),
    (5, 2, 0, 0, 2, 4),
]


def test_all_versions_remain_readable(spark, folder):
    table = open_versioned_table(folder)
    table.merge(make_loads_df(spark), 0)
    assert rows(table.read()) == EXPECTED_LATEST_ROWS
    assert rows(table.read(0), "id", "name") == [(1, "a"), (2, "b"), (3, "c")]
    assert rows(table.read(4), "id", "name") == [
        (1, "a"),
        (2, None),
        (3, "c"),
        (4, "d"),
    ]
    assert history(table) == EXPECTED_HISTORY
    assert rows(
        table.rejected().filter("load_no = 1"), "id", "name", "n_copies", "reason"
    ) == [
        (None, "n", 1, "null_key"),
        (3, None, 1, "conflicting_rows"),
        (3, "x", 2, "conflicting_rows"),
    ]


def test_interrupted_merge_commits_only_complete_versions_and_resumes(
    spark, folder, monkeypatch
):
    original_publish = StagedOutput.publish_as

    def fail_at_third_load(staged_output, target):
        if target.path.endswith("load_no=2/batch=0"):
            raise OSError("stopped")
        return original_publish(staged_output, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StagedOutput, "publish_as", fail_at_third_load)
        open_versioned_table(folder).merge(make_loads_df(spark), 0)
    assert open_versioned_table(folder).versions() == [0, 1]
    for _ in range(2):
        open_versioned_table(folder).merge(make_loads_df(spark), 0)
    assert history(open_versioned_table(folder)) == EXPECTED_HISTORY


def test_expire_removes_superseded_rows_but_keeps_current_rows_and_history(
    spark, folder
):
    table = open_versioned_table(folder)
    table.merge(make_loads_df(spark), 0)
    table.expire(timedelta(days=7))
    assert rows(
        table.row_versions().filter("id <= 2"), "id", "load_no", "superseded_in"
    ) == [
        (1, 0, 5),
        (1, 5, None),
        (2, 1, 5),
        (2, 5, None),
    ]
    assert (
        rows(table.read()) == EXPECTED_LATEST_ROWS
        and history(table) == EXPECTED_HISTORY
    )
    assert table.superseded_folders() == []
    with pytest.raises(ValueError, match="expired"):
        table.read(0)


def test_expire_keeps_folders_from_earlier_runs(spark, folder):
    open_versioned_table(folder).merge(make_loads_df(spark, 0, 1, 2), 0)
    table = open_versioned_table(folder)
    table.expire(timedelta(0))
    table.merge(make_loads_df(spark, 5), 1)
    assert len(table.superseded_folders()) == 2
    assert (
        rows(table.read()) == EXPECTED_LATEST_ROWS
        and history(table) == EXPECTED_HISTORY
    )


def test_loads_split_across_batches_produce_same_table(spark, folder):
    # The second batch contains the conflicting row for id 3 in load 1.
    for batch_id, predicate in enumerate(["name > 'a'", "name IS NULL OR name = 'a'"]):
        for _ in range(2):
            open_versioned_table(folder).merge(
                make_loads_df(spark).filter(predicate), batch_id
            )
    assert (
        rows(open_versioned_table(folder).read()) == EXPECTED_LATEST_ROWS
        and history(open_versioned_table(folder)) == EXPECTED_HISTORY
    )


def test_late_rows_for_load_closed_by_expiry_are_quarantined(spark, folder):
    table = open_versioned_table(folder)
    table.merge(make_loads_df(spark), 0)
    table.expire(timedelta(days=7))
    table.merge(make_loads_df(spark, 1).filter("id = 4"), 1)
    assert rows(table.read()) == EXPECTED_LATEST_ROWS
    assert rows(table.rejected().filter("load_no = 1"), "id", "reason")[-2:] == [
        (3, "conflicting_rows"),
        (4, "load_closed"),
    ]
