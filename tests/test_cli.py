"""End-to-end CLI tests, from input message files to printed output."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbline.cli import main
from kerbline.queries.catalog import QUERIES
from kerbline.sources.results import ResultStore
from kerbline.streaming.ingest import Ingest, Subscriber
from kerbline.streaming.monitor import Monitor
from tests.support import (
    add_ingest_metadata,
    at,
    reading,
    settings,
    values,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    # The truncated line is a synthetic malformed record.
    (inbox_dir / "1.txt").write_text(
        "100.0,A1,007,0,0,500,15\n100.9,A1,007,0,40,500,15\n100.9,A1\n"
    )
    return inbox_dir


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_list_describes_every_query(capsys):
    run("list")
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_subscribe_refresh_and_show(spark, inbox, tmp_path, capsys):
    run("subscribe", inbox, "--format", "text", "--out", tmp_path / "store")
    assert values(
        Subscriber(spark, str(tmp_path / "store")).rejects.read(), "payload"
    ) == ["100.9,A1"]
    run("refresh", "--store", tmp_path / "store", "--out", tmp_path / "results")
    run("show", "list_over_speed", "--results", tmp_path / "results")
    output = capsys.readouterr().out.replace(" ", "")
    assert "|007|40.0|false|" in output and "age_s" in output


def test_ingest_and_refresh_with_wall_clock(spark, inbox, tmp_path):
    run("ingest", inbox, "--format", "text", "--out", tmp_path / "history")
    run(
        "refresh",
        "--history",
        tmp_path / "history",
        "--wall-clock",
        "--out",
        tmp_path / "results",
    )
    store = ResultStore(spark, str(tmp_path / "results"))
    assert values(store.counts(), "metric_value") == [0] * 4
    assert values(store.lists()["list_roads"], "road_name", "mean_speed") == [
        ("A1", 40.0)
    ]


@pytest.mark.parametrize("command", ["subscribe", "ingest", "monitor"])
def test_corrections_in_text_file_take_precedence_across_input_splits(
    spark, tmp_path, command
):
    def ingest_file(file_name: str, cells: list[int]) -> list[tuple]:
        lines = [
            f"{100 + n}.0,A1,007,0,{cell},500,15\n"
            for n in range(200)
            for cell in cells
        ]
        (tmp_path / "inbox" / file_name).write_text("".join(lines[::2] + lines))
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            run(
                command,
                tmp_path / "inbox",
                "--format",
                "text",
                "--out",
                root := str(tmp_path / "job"),
            )
        if command == "subscribe":
            return values(
                Subscriber(spark, root)
                .store.read()
                .selectExpr("seq", "int(split(record_value, ' ')[2])")
            )
        stored_df = (
            Ingest(spark, root).result()
            if command == "ingest"
            else Monitor(spark, root).kinematics.rows.read()
        )
        return values(stored_df, "seq", "car_length")

    (tmp_path / "inbox").mkdir()
    assert ingest_file("b.txt", [9, 4]) == [(202 + 2 * n, 4) for n in range(200)]
    cells_after_restart = dict(ingest_file("a.txt", [1, 2]))
    assert list(cells_after_restart.values()) == [2] * 200


def test_monitor_and_chart_with_wall_clock(spark, inbox, tmp_path, capsys):
    run("monitor", inbox, "--format", "text", "--out", tmp_path, "--wall-clock")
    counts_df = ResultStore(spark, f"{tmp_path}/results").counts()
    assert values(counts_df, "metric_value", "stamp_us") == [(0, 100_900_000)] * 4
    for clock_args, n_rows in [(["--wall-clock"], 0), (["--as-of-us", 110_000_000], 1)]:
        run("chart", "--results", tmp_path / "results", *clock_args)
        assert capsys.readouterr().out.count("1970-01-01") == n_rows


def test_superseded_lists_only_folders_safe_to_delete(spark, tmp_path, capsys):
    for n in range(10):
        ranking_df = spark.sql(f"SELECT 'X' AS car_plate, {n}L AS n_roads")
        ResultStore(spark, str(tmp_path)).publish({"top_100": ranking_df}, {}, n)
    run("superseded", "--out", tmp_path)
    superseded_paths = [Path(line) for line in capsys.readouterr().out.split()]
    assert Counter(path.parent.name for path in superseded_paths) == {
        "metrics": 8,
        "top_100": 2,
    }
    for path in superseded_paths:
        shutil.rmtree(path)
    assert values(ResultStore(spark, str(tmp_path)).lists()["top_100"]) == [("X", 9, 9)]


def test_monitor_resumes_with_new_files_and_rules(spark, inbox, tmp_path, capsys):
    run("monitor", inbox, "--format", "text", "--out", tmp_path / "job")
    (inbox / "2.txt").write_text("101.0,B2,008,0,0,500,15\n")
    run(
        "monitor",
        inbox,
        "--format",
        "text",
        "--out",
        tmp_path / "job",
        "--rules",
        '{"ban": {"min_episodes": 1}}',
    )
    store = ResultStore(spark, str(tmp_path / "job" / "results"))
    assert values(store.lists()["list_banned_cars"], "car_plate") == ["007"]
    log_df = store.count_log()
    assert values(log_df.filter("metric = 'n_cars'"), "stamp_us", "metric_value") == [
        (100_900_000, 1),
        (101_000_000, 2),
    ]

    run("chart", "--results", tmp_path / "job" / "results")
    output = capsys.readouterr().out.replace(" ", "")
    assert output.index(":40.9|1|1|0|") < output.index(":41|2|1|0|")


def test_load_roads_and_follow_road_traffic(tmp_path, capsys):
    (tmp_path / "roads.txt").write_text("A1 2 1 500 015 20 15 03 004 018 -02 001 20\n")
    run("load-roads", tmp_path / "roads.txt", "--out", tmp_path / "table")
    assert "|inserted|1|" in capsys.readouterr().out.replace(" ", "")
    write_tables(
        tmp_path, readings=add_ingest_metadata([reading(plate, 0) for plate in "XYZ"])
    )
    readings_path = tmp_path / "readings.parquet"
    run(
        "follow",
        "road-traffic",
        readings_path,
        "--roads",
        tmp_path / "table",
        "--out",
        tmp_path / "job",
    )
    assert f"|A1|{at(0)}|3|1.0|" in capsys.readouterr().out.replace(" ", "")


def test_subscribe_and_refresh_accept_store_dump(spark, inbox, tmp_path):
    write_tables(
        tmp_path,
        keyed_records=[{"record_key": "100.0 007", "record_value": "B2 0 5 500 15"}],
    )
    dump_path = tmp_path / "keyed_records.parquet"
    run(
        "subscribe",
        inbox,
        "--format",
        "text",
        "--seed",
        dump_path,
        "--out",
        tmp_path / "store",
    )
    assert (
        dict(values(Subscriber(spark, str(tmp_path / "store")).result()))["100.0 007"]
        == "A1 0 0 500 15"
    )
    run("refresh", "--dump", dump_path, "--out", tmp_path / "results")
    assert values(
        ResultStore(spark, str(tmp_path / "results")).lists()["list_roads"], "road_name"
    ) == ["B2"]


def test_log_passes_emits_only_completed_periods(spark, tmp_path):
    century_s = 100 * 365 * 86_400
    write_tables(
        tmp_path,
        readings=add_ingest_metadata([reading("X", -5), reading("X", century_s)]),
    )
    run("log-passes", tmp_path / "readings.parquet", "--out", tmp_path / "log")
    assert values(
        spark.read.parquet(str(tmp_path / "log" / "passes")), "pass_us", "n_cars"
    ) == [(at(0), 1)]


@pytest.mark.parametrize("rules", ["{", '{"bans": {}}', '{"ban": {"window": 5}}'])
def test_invalid_rules_are_rejected(inbox, tmp_path, capsys, rules):
    with pytest.raises(SystemExit):
        run("monitor", inbox, "--out", tmp_path, "--rules", rules)
    assert "argument --rules: invalid" in capsys.readouterr().err


def test_query_accepts_only_supported_options(awkward_dir, tmp_path):
    run(
        "query",
        "snapshot_as_of",
        "--data",
        awkward_dir,
        "--as-of-us",
        at(-600),
        "--save",
        tmp_path / "snapshot",
    )
    assert set(pq.read_table(tmp_path / "snapshot")["as_of_us"].to_pylist()) == {
        at(-600)
    }
    with pytest.raises(SystemExit, match="takes no as_of_us"):
        run("query", "trips", "--data", awkward_dir, "--as-of-us", 0)
