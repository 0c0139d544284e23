"""Test helpers for building small input tables and comparing results."""

import csv
import itertools
import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.schemas import DOUBLE, INPUT_SCHEMAS, LISTING_SCHEMA, schema
from forecourt.sources import files
from forecourt.sources.warehouse import Warehouse

SCHEMAS = INPUT_SCHEMAS | {"used_cars": schema(LISTING_SCHEMA, cost_basis=DOUBLE)}

DEFAULT_LISTING = {
    "title": "Alto",
    "price": 1_000_000.0,
    "mileage": 50_000.0,
    "fuel": "Petrol",
    "engine": 1_000.0,
    "transmission": "Manual",
    "city": "Varn",
    "last_updated": "3 days ago",
    "model_year": 2019,
    "date_posted": datetime(2024, 1, 15),
    "status": "sold",
    "time_to_sell": 20.0,
    "cost_basis": 900_000.0,
}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_listing_rows(overrides: Iterable[dict]) -> list[dict]:
    """Build one listing per override dict, starting from the defaults and a sequential ID."""
    return [
        DEFAULT_LISTING | {"listing_id": i} | override
        for i, override in enumerate(overrides)
    ]


def listings(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    """Return the result of ``make_listing_rows`` as a DataFrame."""
    return table(spark, "used_cars", make_listing_rows(overrides))


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the given DDL schema."""
    df_schema = StructType.fromDDL(ddl)
    records = [dict(zip(df_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(df_schema)), df_schema
    )


def append_input_file(data_dir: Path, name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet part file to an input table."""
    folder = data_dir / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        folder / f"part-{len(list(folder.iterdir()))}.parquet",
    )


def read_input_rows(data_dir: str | Path, name: str) -> list[dict]:
    """Read all rows of an input table."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                path_pattern = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{path_pattern}')"
                )
        return conn.sql(sql).to_arrow_table()


def to_sorted_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once ``df`` has been collected."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def read_export(spark: SparkSession, output_dir: Path, name: str) -> list[dict]:
    """Read the current rows of a CSV export as a non-Spark consumer would."""
    rows = []
    for version in Warehouse(spark, output_dir).exports(name).current():
        for path in sorted(Path(version.path.removeprefix("file:")).rglob("*.csv")):
            with path.open(encoding="utf-8", newline="") as file:
                rows += csv.DictReader(file)
    return rows


def read_quarantine(output_dir: Path, name: str) -> list[dict]:
    """Read the rows that the latest run quarantined under ``name``."""
    latest_run_dir = max((output_dir / "quarantine" / name).iterdir())
    return [
        row
        for path in latest_run_dir.rglob("*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    ]


@contextmanager
def stopping_before_publishing(folder: str, times_passed: int = 0):
    """Inject and expect a job failure after writing under ``folder`` but before the commit."""
    original_touch = files.touch
    call_counter = itertools.count()

    def failing_touch(spark: SparkSession, path: str) -> None:
        if folder in path and next(call_counter) >= times_passed:
            raise OSError("the job was stopped")
        original_touch(spark, path)

    with patch.object(files, "touch", failing_touch), pytest.raises(
        Exception, match="the job was stopped"
    ):
        yield


def run_cases_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> dict[object, Future]:
    """Run ``check`` for the ``case`` of every selected test that uses the requesting fixture.

    Small Spark jobs spend most of their time waiting, so running several concurrently takes
    little longer than running one.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    cases = [test.callspec.params["case"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(check, case) for case in cases}


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
