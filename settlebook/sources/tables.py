"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from settlebook.session import run_concurrently
from settlebook.sources.storage import SharedPath

CATALOG_PREFIX = "catalog:"

# Config key prefix for mapping logical names to source names. Append `<table>` or `<table>.<column>`.
COLUMN_MAPPING_PREFIX = "spark.settlebook.storedAs."

SCHEMAS = {
    "platform_orders": (
        "order_id bigint, sold_at timestamp_ntz, branch string, payout decimal(18,4), "
        "platform string, loaded_at timestamp_ntz"
    ),
    "bank_movements": (
        "bank_id bigint, posted_on date, total decimal(18,4), platform string, "
        "transfer_ref string, memo string, loaded_at timestamp_ntz"
    ),
    "branches": (
        "branch_id bigint, branch string, segment string, platform_alias string, status string"
    ),
    "treasury_calendar": "cal_date date, is_business int",
    "ledger_accounts": "account_key string, account_code string, account_name string, active int",
    "match_reviews": (
        "review_id bigint, bank_id bigint, branch string, batch_date date, confirmed int"
    ),
    "payments": (
        "source_file string, source_row bigint, id bigint, description string, amount string"
    ),
    "payment_catalog": "id bigint, category string",
    "payment_workbooks": "source_file string, loaded_at timestamp_ntz, content binary",
    "catalog_files": "source_file string, loaded_at timestamp_ntz, content string",
}

# Not needed for reconciliation; each column is required only by the jobs that use it.
OPTIONAL_COLUMNS = {
    "platform_orders": ("order_id", "loaded_at"),
    "bank_movements": ("transfer_ref", "memo", "loaded_at"),
}


class InputError(ValueError):
    """Raised when an input is missing or does not match its expected schema."""


def require_path(spark: SparkSession, path: str) -> str:
    """Return `path`, raising `InputError` if it does not exist."""
    if not SharedPath(spark, path).exists():
        raise InputError(f"{path} does not exist")
    return path


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string."""
    return StructType.fromDDL(schema).names


def read_ledger_table(
    spark: SparkSession,
    source: str,
    schema: str,
    column_mapping: Mapping[str, str] | None = None,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Read a Parquet path or `catalog:<table>`, selecting and casting the columns in `schema`.

    `column_mapping` maps schema column names to source names where they differ. Any
    `optional_columns` missing from the source are omitted.
    """
    try:
        if source.startswith(CATALOG_PREFIX):
            source_df = spark.table(source.removeprefix(CATALOG_PREFIX))
        else:
            source_df = spark.read.parquet(require_path(spark, source))
        expected_schema = StructType.fromDDL(schema)
        available_columns = {name.lower() for name in source_df.columns}
        source_names = {
            name: (column_mapping or {}).get(name, name)
            for name in expected_schema.names
        }
        missing = [
            name
            for name in source_names
            if source_names[name].lower() not in available_columns
        ]
        if missing_required := [
            source_names[name] for name in missing if name not in optional_columns
        ]:
            raise InputError(
                f"{source} lacks the column(s) {', '.join(missing_required)}"
            )
        return source_df.selectExpr(
            *(
                f"cast(`{source_names[field.name]}` as {field.dataType.simpleString()}) as {field.name}"
                for field in expected_schema
                if field.name not in missing
            )
        )
    except AnalysisException as error:
        raise InputError(
            f"{source} cannot be read as ({schema}): {error.getMessage()}"
        ) from error


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a folder of `<name>.parquet` tables or from `catalog:<database>`.

    Session settings under `COLUMN_MAPPING_PREFIX` override the source table and column names.
    """
    table = spark.conf.get(f"{COLUMN_MAPPING_PREFIX}{name}", name)
    in_catalog = data_dir.startswith(CATALOG_PREFIX)
    source = f"{data_dir}.{table}" if in_catalog else f"{data_dir}/{table}.parquet"
    schema = SCHEMAS[name]
    column_mapping = {
        c: spark.conf.get(f"{COLUMN_MAPPING_PREFIX}{name}.{c}", c)
        for c in column_names(schema)
    }
    return read_ledger_table(
        spark, source, schema, column_mapping, OPTIONAL_COLUMNS.get(name, ())
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, listing their files and validating their schemas concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )
