"""Helpers that build small test inputs and compare results."""

import io
import math
import os
import stat
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from holdlake.schema import HOLD_COLUMNS, PAYLOAD_COLUMNS
from tests.hostile import SCHEMAS

_PRINT_LOCK = threading.Lock()

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}
_DEFAULT_HOLD = {
    "pickup_library": "NORTH",
    "inactive_reason": "FILLED",
    "date_inactive": 20180110,
    "date_hold_placed": 20180101,
    "hold_type": "T",
    "override_flag": "N",
    "pickup_notices": 1,
    "date_notified": 20180108,
    "date_available": 20180108,
    "item_type": "BOOK",
    "date_inserted": 20180111,
    "line_id": 1,
}


def get_data_folder(name: str) -> str:
    """Return the path to a sample dataset, such as ``sf0.01``."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(root, name)


def make_hold(**changes) -> tuple:
    """Build a hold store row from default values, overridden by ``changes``."""
    assert changes.keys() <= _DEFAULT_HOLD.keys()
    return tuple({**_DEFAULT_HOLD, **changes}[name] for name in HOLD_COLUMNS)


def live_hold(item_id: int | None, **changes) -> tuple:
    """Build a hold row in the live system's schema."""
    return (item_id, *make_hold(**changes)[: len(PAYLOAD_COLUMNS) - 1])


def line(**changes) -> str:
    """Build a pipe-delimited line for an activity file."""
    return "".join(
        f"{value}|" for value in make_hold(**changes)[: len(PAYLOAD_COLUMNS)]
    )


def write_activity_file(
    folder,
    suffix: str,
    lines: Iterable[str],
    modified_at: datetime = datetime(2020, 3, 5),
) -> Path:
    """Write an activity file named with the standard prefix followed by ``suffix``."""
    path = Path(folder) / f"Holds_activity_for_{suffix}"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
    mtime = modified_at.replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (mtime, mtime))
    return path


def create_unreadable_file(folder, suffix: str) -> Path:
    """Create a socket node at an activity file path, so that even root cannot open it."""
    path = write_activity_file(folder, suffix, [])
    mtime = path.stat().st_mtime
    path.unlink()
    os.mknod(path, stat.S_IFSOCK)
    os.utime(path, (mtime, mtime))
    return path


def files_below(folder) -> dict[str, bytes]:
    """Recursively read all files under ``folder`` and return their contents keyed by path."""
    return {
        str(path): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically, with nulls first and floats used only as tiebreakers."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0,) if v is None else (1,) if isinstance(v, float) else (1, v) for v in row
        ]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, records), key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with _PRINT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check`` on the ``name`` parameter of each selected test that uses the calling fixture.

    Planning dominates the runtime of small queries, so running them concurrently is much faster.
    """
    dependent_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in dependent_tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in names}


def run_sql(folder: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run SQL against the tables in a data folder using in-process DuckDB."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
        )
    return connection.execute(statement)


def assert_matches_sql(result_df: DataFrame, folder: str, statement: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of a SQL statement."""
    cursor = run_sql(folder, statement)
    assert result_df.dtypes == [
        (name, _SPARK_TYPES[str(dtype)]) for name, dtype, *_ in cursor.description
    ]
    actual = rows(result_df)
    expected = sort_rows(cursor.fetchall())
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
