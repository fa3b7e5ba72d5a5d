"""Tests for streaming CDC files into the change log and the current table. All records are synthetic."""

import os
import shutil

import pytest

from cupel.errors import (
    FullRefreshRequiredError,
    HistoryExpiredError,
    SourceNotFoundError,
)
from cupel.plans.customer_tables import delivered_changes, publish_history
from cupel.plans.retail import CITY_HISTORY
from cupel.plans.retail import CUSTOMER_CHANGE_JOB as JOB
from tests.comparing import assert_rows
from tests.helpers import CHANGE_HEADER, write_lines


def names(namespace):
    return namespace.read(JOB.current_table).select("customer_id", "customer_name")


def test_files_are_processed_exactly_once_across_runs_and_restarts(
    namespace, tmp_path, despite_stops
):
    source_dir = tmp_path / "cdc"
    first_batch = [
        "1,new,,,UPDATE,5",
        "2,,,,DELETE,5",
        "3,old,,,INSERT,1",
        ",none,,,INSERT,1",
    ]
    write_lines(source_dir / "1.csv", CHANGE_HEADER, *first_batch)
    assert despite_stops(lambda: JOB.run(namespace, str(source_dir))) == 3
    assert_rows(names(namespace), [(1, "new"), (3, "old")])

    late_file = write_lines(
        source_dir / "2.csv",
        CHANGE_HEADER,
        "1,late,,,UPDATE,4",
        "2,late,,,UPDATE,4",
        "3,,,,delete,2",
    )
    os.utime(late_file, (0, 0))
    assert despite_stops(lambda: JOB.run(namespace, f"{source_dir}/")) == 3
    JOB.run(namespace, str(source_dir))
    assert_rows(names(namespace), [(1, "new"), (3, None)])
    assert namespace.read(JOB.log_table).count() == 7
    assert len(namespace.table(JOB.current_table).superseded()) == 1


def test_empty_source_creates_empty_tables_and_later_files_populate_them(
    namespace, tmp_path
):
    source_dir = tmp_path / "cdc"
    source_dir.mkdir()
    JOB.run(namespace, str(source_dir))
    assert namespace.read(JOB.current_table).columns == CHANGE_HEADER.split(",")[:4]
    assert_rows(names(namespace), [])
    write_lines(source_dir / "1.csv", CHANGE_HEADER, "1,first,,,INSERT,1")
    JOB.run(namespace, str(source_dir))
    assert_rows(names(namespace), [(1, "first")])


def test_changing_source_requires_full_refresh_that_resets_state(namespace, tmp_path):
    old_dir = tmp_path / "old"
    new_dir = tmp_path / "new"
    write_lines(
        old_dir / "1.csv",
        CHANGE_HEADER,
        f"1,old,,,INSERT,{2**63 - 1}",
        "2,old,,,INSERT,1",
    )
    write_lines(new_dir / "1.csv", CHANGE_HEADER, "1,new,,,INSERT,1")
    JOB.run(namespace, str(old_dir))
    with pytest.raises(FullRefreshRequiredError):
        JOB.run(namespace, str(new_dir))
    with pytest.raises(SourceNotFoundError):
        JOB.run(namespace, str(tmp_path / "mistyped"), full_refresh=True)
    assert namespace.read(JOB.log_table).count() == 2

    JOB.run(namespace, str(new_dir), full_refresh=True)
    write_lines(new_dir / "2.csv", CHANGE_HEADER, "3,later,,,INSERT,2")
    JOB.run(namespace, str(new_dir))
    assert_rows(names(namespace), [(1, "new"), (3, "later")])
    assert namespace.read(JOB.log_table).count() == 2


def test_job_resumes_after_log_compaction(namespace, tmp_path):
    source_dir = tmp_path / "cdc"
    write_lines(source_dir / "1.csv", CHANGE_HEADER, "1,a,,,INSERT,1", "2,a,,,INSERT,1")
    JOB.run(namespace, str(source_dir))
    write_lines(source_dir / "2.csv", CHANGE_HEADER, "1,b,,,UPDATE,2", "2,,,,DELETE,5")
    JOB.ingest(namespace, str(source_dir))
    compacted_df = JOB.compact_log(namespace).select(
        "customer_id", "change_type", "events_removed"
    )
    assert_rows(compacted_df, [(1, "UPDATE", 1), (2, "DELETE", 1)])

    write_lines(
        source_dir / "3.csv", CHANGE_HEADER, "2,late,,,UPDATE,4", "3,c,,,INSERT,6"
    )
    JOB.run(namespace, str(source_dir))
    assert_rows(names(namespace), [(1, "b"), (3, "c")])
    assert JOB.compact_log(namespace).count() == 3


def test_history_is_complete_after_compaction_and_raises_once_expired(
    namespace, tmp_path
):
    source_dir = tmp_path / "cdc"
    write_lines(
        source_dir / "1.csv",
        CHANGE_HEADER,
        "1,a,Oslo,,INSERT,1",
        "1,a,Bergen,,UPDATE,2",
    )
    JOB.ingest(namespace, str(source_dir))
    JOB.compact_log(namespace)
    write_lines(source_dir / "2.csv", CHANGE_HEADER, "1,a,Bodø,,UPDATE,3")
    JOB.ingest(namespace, str(source_dir))
    expected_history = [(1, "Oslo", 1, 2), (1, "Bergen", 2, 3), (1, "Bodø", 3, None)]
    assert (
        delivered_changes(namespace).count()
        == publish_history(namespace, delivered_changes(namespace)).count()
        == 3
    )
    CITY_HISTORY.update(JOB.stream_all_events(namespace), namespace)
    assert_rows(CITY_HISTORY.read(namespace), expected_history)

    shutil.rmtree(*namespace.find(JOB.log_table).superseded())
    for read_events in (delivered_changes, JOB.stream_all_events):
        with pytest.raises(HistoryExpiredError):
            read_events(namespace)
