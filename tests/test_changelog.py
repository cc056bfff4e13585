"""Tests for changelog tables: upserts, batch replays, crash recovery and compaction."""

from __future__ import annotations

import random
import shutil

import pytest

from kerbline.schemas import LONG, STRING, schema
from kerbline.sources import changelog
from kerbline.sources.changelog import ChangeLog, RunningTotals
from tests.support import count_files_read, create_df, values

SCHEMA = schema(key=STRING, n=LONG)


@pytest.fixture
def rows(spark):
    return lambda **pairs: create_df(
        spark, [{"key": key, "n": n} for key, n in pairs.items()], SCHEMA
    )


@pytest.fixture
def log(spark, tmp_path) -> ChangeLog:
    return ChangeLog(spark, str(tmp_path), SCHEMA, ["key"])


def test_new_table_is_empty_with_expected_schema(log):
    assert (
        log.read().schema == SCHEMA and log.read().isEmpty() and log.next_batch() == 0
    )


def test_latest_batch_takes_precedence_and_earlier_snapshots_stay_readable(log, rows):
    log.append(0, rows(a=1, b=1))
    log.append(1, rows(b=2, c=2))
    assert values(log.read()) == [("a", 1), ("b", 2), ("c", 2)]
    assert values(log.read(before=1)) == [("a", 1), ("b", 1)]


def test_version_column_takes_precedence_over_batch_id(spark, tmp_path, rows):
    log = ChangeLog(spark, str(tmp_path), SCHEMA, ["key"], versions=["n"])
    log.append(0, rows(a=5, b=None))
    log.append(1, rows(a=4, b=-1))
    assert values(log.read()) == [("a", 5), ("b", -1)]


def test_replaying_last_batch_is_noop_and_older_batch_raises(log, rows):
    log.append(3, rows(a=1))
    log.append(3, rows(a=2))
    assert values(log.read()) == [("a", 1)]
    with pytest.raises(ValueError, match="checkpoint"):
        log.append(0, rows(a=3))


def test_uncommitted_batch_is_ignored_and_can_be_rewritten(log, rows, tmp_path):
    log.append(0, rows(a=1))
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert log.read().isEmpty()
    log.append(0, rows(b=1))
    assert values(log.read()) == [("b", 1)]


def test_upsert_writes_only_new_or_changed_rows(log, rows):
    log.upsert(0, rows(a=1, b=None))
    log.upsert(1, rows(a=2, b=None, c=3))
    assert values(log.changes(1)) == [("a", 2), ("c", 3)]


def test_replace_deletes_only_within_scope(log, rows):
    log.append(0, rows(a=1, b=1, c=1))
    log.replace(1, rows(a=1, d=1), scope=rows(a=0, b=0, d=0).select("key"))
    assert values(log.read(), "key") == ["a", "c", "d"]
    assert values(log.changes(1), "key") == ["d"]


def test_read_with_matching_prunes_partitions(spark, tmp_path, rows):
    log = ChangeLog(spark, str(tmp_path), SCHEMA, ["key"], partition_by="n")
    log.append(0, rows(a=1, b=2, c=2, d=3), clustered=True)
    matched_df = log.read(matching=rows(b=2))
    assert values(matched_df) == [("b", 2)] and count_files_read(matched_df) == 1


def test_running_totals_accumulate_and_drop_zero_rows(spark, tmp_path, rows):
    totals = RunningTotals(spark, str(tmp_path), SCHEMA, ["key"])
    null_key_df = create_df(spark, [{"key": None, "n": 1}], SCHEMA)
    totals.add(0, rows(a=2, b=1).union(null_key_df))
    totals.add(1, rows(a=1, c=4).union(null_key_df), removed=rows(b=1))
    assert values(totals.read()) == [(None, 2), ("a", 3), ("c", 4)]


def test_compaction_preserves_data_and_deletes_only_current_run_folders(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(changelog, "COMPACT_EVERY", 3)
    ChangeLog(spark, str(tmp_path), SCHEMA, ["key"]).append(0, rows(first=1))
    (previous_run_dir,) = tmp_path.iterdir()

    log, expected, rng = (
        ChangeLog(spark, str(tmp_path), SCHEMA, ["key"]),
        {"first": 1},
        random.Random(6),
    )
    for batch_id in range(1, 12):
        previous_state = {key: n for key, n in expected.items() if n}
        batch = {
            key: rng.choice([0, batch_id, batch_id])
            for key in rng.sample("abcdefgh", 3)
        }
        log.append(batch_id, rows(**batch), withdrawn="n = 0")
        expected |= batch
        assert dict(values(log.read(before=batch_id))) == previous_state

    assert dict(values(log.read())) == {key: n for key, n in expected.items() if n}
    assert len({path.rsplit("/", 1)[0] for path in log.read().inputFiles()}) == 2
    assert previous_run_dir.exists() and len(list(tmp_path.iterdir())) == 6


def test_deleting_superseded_folders_bounds_storage_across_runs(spark, tmp_path, rows):
    (tmp_path / "notes").mkdir()
    for batch_id in range(40):
        log = ChangeLog(spark, str(tmp_path), SCHEMA, ["key"])
        log.append(batch_id, rows(**{"latest": batch_id, f"key{batch_id}": 1}))
        for path in changelog.list_superseded_folders(spark, str(tmp_path)):
            shutil.rmtree(path)
        assert len(list(tmp_path.iterdir())) <= 2 * changelog.COMPACT_EVERY
    assert (tmp_path / "notes").exists() and log.read().count() == 41
    assert (
        values(log.read(before=39).filter("n > 1")) == [("latest", 38)]
        and log.changes(39).count() == 2
    )


def test_changes_between_two_batches(log, rows):
    for batch_id, batch_df in enumerate(
        [rows(a=0, b=0, c=0), rows(a=1, b=1), rows(a=2), rows(c=3)]
    ):
        log.append(batch_id, batch_df)
    assert values(log.changes_between(0, 3)) == [("a", 2), ("b", 1)]
