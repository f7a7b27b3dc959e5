import inspect
from pathlib import Path

import pytest

from holdlake.cli import main
from holdlake.commands import QUERY_OPTIONS
from holdlake.lake import Lake
from holdlake.registry import discover_queries
from tests.deliveries import LOADED_ROWS, deliver_mixed_files
from tests.hostile import write_tables
from tests.support import write_activity_file, make_hold, line, live_hold, rows


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> tuple[int, str]:
        exit_code = main([str(arg) for arg in args], spark)
        return exit_code, capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def data(tmp_path):
    tables = {
        "hold_history": [make_hold()],
        "live_holds": [live_hold(1)],
        "catalog_copies": [(1, "BOOK")],
        "checkouts": [(20180131120000, "NORTH", 1)],
        "job_requests": [(1, "holds", "20180101,20180131"), (2, "holds", "soon")],
    }
    return write_tables(tmp_path, tables)


def test_lake_lifecycle_end_to_end(spark, run, tmp_path):
    lake_dir = tmp_path / "lake"
    source_dir = tmp_path / "source"
    deliver_mixed_files(source_dir)
    assert run("nightly", lake_dir, source_dir) == (2, "")
    assert run("create", lake_dir) == (0, "created an empty store")
    assert run("rebuild", lake_dir) == (2, "")
    expected_output = "failed: 2 of 5 files; 9 rows loaded, 17 lines archived"
    assert run("nightly", lake_dir, source_dir) == (1, expected_output)

    assert run("purge", lake_dir, "2020-03-01") == (
        0,
        "changed nothing; add --yes to purge",
    )
    assert run("purge", lake_dir, "99999999", "--yes") == (2, "")
    assert run("purge", lake_dir, "2020-03-01", "--yes") == (0, "purged 6 rows")
    exit_code, output = run("status", lake_dir)
    assert (exit_code, output.count("obsolete: "), output.count("to mend: ")) == (
        1,
        1,
        2,
    )
    assert run("repair", lake_dir, "2020-03-01") == (0, "added 0 rows")
    assert run("undo-purges", lake_dir) == (
        0,
        "restored 6 rows; 0 lines were unreadable",
    )

    run("create", lake_dir, "--replace")
    assert run("rebuild", lake_dir) == (0, "the store holds 9 rows")
    assert run("unpack", lake_dir, tmp_path / "files") == (0, "unpacked 4 files")
    assert run("cluster", lake_dir, lake_dir / "hold_store") == (0, "")
    assert run("dump", lake_dir, tmp_path / "dump") == (0, "")
    assert rows(Lake(spark, str(lake_dir)).store.read()) == LOADED_ROWS
    assert spark.read.text(str(tmp_path / "dump")).count() == len(LOADED_ROWS)


def test_dump_can_be_imported_and_queried(run, lake, tmp_path):
    # Synthetic dump; the second line is deliberately truncated.
    dump_path = tmp_path / "holds.txt"
    dump_path.write_text("|".join(map(str, make_hold())) + "\nNORTH|FILL\n")
    assert run("import", lake.root, tmp_path / "missing") == (2, "")
    assert run("import", lake.root, dump_path) == (
        1,
        "restored 1 rows; 1 lines were unreadable",
    )
    exit_code, output = run(
        "sql", lake.root, "SELECT max(DateInactive) FROM inactive_holds"
    )
    assert exit_code == 0 and "20180110" in output


def test_invalid_input_and_unexpected_errors_have_distinct_exit_codes(
    run, lake, monkeypatch
):
    def raise_connection_error(*_args):
        raise ConnectionError

    assert run("sql", lake.root, "SELECT nothing FROM nowhere") == (2, "")
    assert run("dump", lake.root, lake.root) == (2, "")
    monkeypatch.setattr("holdlake.commands.export_delimited", raise_connection_error)
    assert run("dump", lake.root, lake.root) == (3, "")


def test_individual_commands_ingest_extract_into_store(run, lake, data, tmp_path):
    assert run("insert", lake.root, f"{data}/hold_history.parquet")[0] == 0
    assert run("extract", data, 20180112, tmp_path / "out")[0] == 0
    assert run("fetch", lake.root, tmp_path / "out") == (0, "fetched 1 files")
    assert run("archive", lake.root) == (0, "archived 1 lines")
    assert run("watch", lake.root) == (0, "")
    assert run("load", lake.root) == (0, "ok; 0 rows loaded, 0 lines archived")
    assert rows(lake.store.read()) == [make_hold(), make_hold(date_inserted=20180112)]


def test_report_commands_print_output_path(run, data, tmp_path):
    output_dir = tmp_path / "reports"
    period = "20180101,20180131"
    _, holds_path = run("holds-report", data, period, output_dir)
    _, checkouts_path = run(
        "checkouts-report", data, period, output_dir, "--whole-end-day"
    )
    assert Path(holds_path).read_text().splitlines()[1] == "NORTH,FILLED,BOOK,1,,"
    assert Path(checkouts_path).read_text().splitlines()[1] == "NORTH,BOOK,1,,"
    assert run("holds-report", data, "January", output_dir) == (2, "")
    assert run("requests", data, output_dir)[0] == 1


def test_query_result_can_be_saved(spark, run, data, tmp_path):
    assert run("query", "holds_report", data, "--save", tmp_path / "saved") == (0, "")
    assert rows(spark.read.parquet(str(tmp_path / "saved"))) == [
        ("NORTH", "FILLED", "BOOK", 1, 1)
    ]


def test_query_accepts_only_supported_options(spark, run, tmp_path):
    tables = {
        "hold_history": [make_hold(), make_hold(line_id=2, date_inactive=20170505)],
        "checkouts": [(20170505120000, "NORTH", 1)] * 4,
        "catalog_copies": [(1, "BOOK")],
    }
    args = "query", "hold_share_by_branch_type", write_tables(tmp_path, tables)
    assert run(
        *args, "--period", "20170101,20171231", "--save", tmp_path / "saved"
    ) == (0, "")
    assert rows(spark.read.parquet(str(tmp_path / "saved"))) == [
        ("NORTH", "BOOK", 1, 4, 0.25)
    ]
    assert (
        run(*args, "--run-day", "20190501") == run(*args, "--period", "2017") == (2, "")
    )


def test_all_query_parameters_are_exposed_as_options():
    queries = discover_queries().values()
    parameters = {
        name for query in queries for name in inspect.signature(query).parameters
    }
    assert parameters == {"spark", "data_dir", *QUERY_OPTIONS}


def test_full_codes_setting_persists_after_store_loss(run, lake, tmp_path):
    write_activity_file(
        lake.landing.root, "20180111.lst", [line(pickup_library="NORTHWEST")]
    )
    assert run("load", lake.root, "--full-codes")[0] == 0
    Path(lake.store.path).rename(tmp_path / "lost")
    assert run("rebuild", lake.root) == (0, "the store holds 1 rows")
    assert rows(lake.store.read()) == [make_hold(pickup_library="NORTHWEST")]
    run("create", lake.root, "--replace")
    assert run("repair", lake.root, "20170101") == (0, "added 1 rows")
    assert rows(lake.store.read()) == [make_hold(pickup_library="NORTHWEST")]


def test_truncated_codes_are_recovered_into_new_lake_and_not_mixed_with_full_codes(
    spark, run, lake, tmp_path
):
    write_activity_file(
        lake.landing.root, "20180111.lst", [line(pickup_library="NORTHWEST")]
    )
    run("load", lake.root)
    assert run("load", lake.root, "--full-codes") == (2, "")
    assert run("recover-codes", lake.root, tmp_path / "new")[0] == 0
    recovered_store = Lake(spark, str(tmp_path / "new")).store
    assert recovered_store.full_codes and rows(recovered_store.read()) == [
        make_hold(pickup_library="NORTHWEST")
    ]
    assert rows(lake.store.read()) == [make_hold(pickup_library="NORTHW")]


def test_follow_command_processes_feed(run, data, checkouts_of, tmp_path):
    checkouts_of([(20180131120000, "NORTH", 1)]).write.parquet(
        str(tmp_path / "feeds/checkouts")
    )
    exit_code, output = run(
        "follow", "weekly-checkouts", data, tmp_path / "feeds", tmp_path / "weekly"
    )
    assert exit_code == 0 and "20180129" in output
