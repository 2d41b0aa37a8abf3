"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from settlebook.plain_sql import load_plain_sql
from settlebook.sources.tables import SCHEMAS

PLATFORM = "ZARPIX"
DEFAULT_LOADED_AT = datetime(2024, 2, 1)


def day(text: str) -> date:
    """Parse a `YYYY-MM-DD` or `MM-DD` date. The year defaults to 2024."""
    return date.fromisoformat(text if len(text) > 5 else f"2024-{text}")


def amount(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def make_sale(
    order_id, sale_date, branch, payout, platform=PLATFORM, loaded_at=DEFAULT_LOADED_AT
) -> tuple:
    sold_at = sale_date and datetime.combine(
        day(sale_date), datetime.min.time()
    ) + timedelta(hours=13)
    return order_id, sold_at, branch, amount(payout), platform, loaded_at


def make_movement(
    bank_id,
    pay_date,
    total,
    platform=PLATFORM,
    ref=None,
    memo=None,
    loaded_at=DEFAULT_LOADED_AT,
):
    return (
        bank_id,
        pay_date and day(pay_date),
        amount(total),
        platform,
        ref,
        memo,
        loaded_at,
    )


def make_weekday_calendar(
    start="2023-12-01", end="03-31", holidays=("01-01", "01-15")
) -> list[tuple]:
    days = (day(start) + timedelta(n) for n in range((day(end) - day(start)).days + 1))
    return [(d, int(d.weekday() < 5 and d not in map(day, holidays))) for d in days]


ACCOUNTS = [
    ("BANK", "1020", "Bank", 1),
    (" zarpix ", "1150", "Platform receivable", 1),
    ("BANK", "1019", "Closed", 0),
]


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples. `schema` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_inputs(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to `data_dir` as Parquet and return its path.

    Omitted tables are empty, except for the calendar and accounts, which have default rows.
    """
    tables = {
        "treasury_calendar": make_weekday_calendar(),
        "ledger_accounts": ACCOUNTS,
        **tables,
    }
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.pop(name, ()), schema), data_dir / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def nulls_first(values: Iterable) -> tuple:
    return tuple((0,) if value is None else (1, value) for value in values)


def _sort_key(row: tuple) -> tuple:
    non_float_key = nulls_first(
        0.0 if isinstance(value, float) else value for value in row
    )
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floats only."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_agrees_with_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    cursor = connect_duckdb(data_dir).execute(load_plain_sql(query_name))
    assert df.columns == [column[0] for column in cursor.description]
    assert_same_rows(df, cursor.fetchall())
