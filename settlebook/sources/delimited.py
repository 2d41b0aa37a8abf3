"""CSV readers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_position,
    concat,
    count,
    every,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, StructType

from settlebook.functions.money import NUMBER_PATTERN
from settlebook.functions.text import null_if_missing, whole_number
from settlebook.sources.inbox import LoadResult
from settlebook.sources.storage import materialize
from settlebook.sources.tables import InputError

# A field is an optional quoted section followed by any text up to the next delimiter. An unclosed
# quote fails to match, so the matched records are then shorter in total than the input text.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_FIELD = rf'(?:{_QUOTED}|(?!"))[^,\n]*+'
_RECORD = rf"\G{_FIELD}(?:,{_FIELD})*+\n"


def read_delimited(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read CSV files of any size that share a header. Missing-value tokens become null.

    `schema` selects columns by name and sets their types; values that fail to cast become null.
    Without it, integer columns are inferred as bigint, other numeric columns as double and the
    rest as string. Files are splittable unless `multi_line` allows line breaks within quotes.
    For files that have varying layouts or may be malformed, see `parse_csv_files`.
    """
    raw = spark.read.csv(
        path, header=True, escape='"', multiLine=multi_line, enforceSchema=False
    )
    columns = {name: null_if_missing(raw[f"`{name}`"]) for name in raw.columns}
    target_schema = StructType.fromDDL(schema or _infer_schema(raw, columns))
    if missing := [name for name in target_schema.names if name not in columns]:
        raise InputError(f"{path} lacks the column(s) {', '.join(missing)}")
    typed_columns = []
    for field in target_schema:
        column = columns[field.name]
        column = (
            whole_number(column) if isinstance(field.dataType, IntegralType) else column
        )
        typed_columns.append(column.try_cast(field.dataType).alias(field.name))
    return raw.select(*typed_columns)


def _infer_schema(df: DataFrame, columns: Mapping[str, Column]) -> str:
    def infer_type(column: Column) -> Column:
        is_integer = count(whole_number(column)) == count(column)
        is_numeric = every(column.rlike(NUMBER_PATTERN))
        return when(is_integer, "bigint").when(is_numeric, "double").otherwise("string")

    data_types = df.agg(*map(infer_type, columns.values())).first()
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in zip(columns, data_types)
    )


def parse_csv_files(files: DataFrame, column_mapping: Mapping[str, str]) -> LoadResult:
    """Parse UTF-8 CSV `files` into string columns, with `source_file` and `source_row`.

    `column_mapping` maps headers, resolved per file, to output column names. The header is row 1,
    and empty lines are not counted. Absent fields and missing-value tokens become null. A file
    rejected with reason 'unclosed_quote', 'missing_column' or 'hidden' produces no rows.
    """
    headers = lit(list(column_mapping))
    text = expr(
        r"regexp_replace(make_valid_utf8(string(content)), r'\A\x{FEFF}', '') || '\n'"
    )
    reason_expr = """
        case
            when text is null then 'hidden'
            when aggregate(lines, 0, (n, line) -> n + octet_length(line)) < octet_length(text)
                then 'unclosed_quote'
            when size(missing) > 0 then 'missing_column'
        end"""
    records_expr = r"array_remove(transform(lines, line -> regexp_replace(line, r'\r?\n\z', '')), '')"
    parsed = (
        files.select("source_file", text.alias("text"))
        .withColumn("lines", regexp_extract_all("text", lit(_RECORD), 0))
        .withColumn("records", expr(records_expr))
        .withColumn(
            "header",
            transform(_split_fields("coalesce(get(records, 0), '')"), _unquote),
        )
        .withColumn("missing", array_except(headers, "header"))
        .withColumn("reason", expr(reason_expr))
    )
    output_columns = (
        null_if_missing(_unquote(expr(f"get(fields, int(places[{index}]) - 1)"))).alias(
            name
        )
        for index, name in enumerate(column_mapping.values())
    )
    # A rejected file emits one row with a null record, so one pass yields records and rejections.
    # Only record splitting needs the whole file; field parsing is rebalanced across all tasks.
    rows = (
        parsed.withColumn(
            "places", transform(headers, lambda h: array_position("header", h))
        )
        .selectExpr(
            "source_file",
            "reason",
            "if(text is null, null, nullif(array_join(missing, ', '), '')) as detail",
            "places",
            "posexplode_outer(if(reason is null, records, null)) as (before, record)",
        )
        .hint("rebalance")
        .withColumn("fields", _split_fields("record"))
        .select(
            "source_file",
            expr("before + 1L as source_row"),
            *output_columns,
            "reason",
            "detail",
        )
    )
    rows = materialize(rows, "records")
    return LoadResult(
        rows=rows.filter("source_row > 1").drop("reason", "detail"),
        rejected=rows.filter("reason is not null").select(
            "source_file", "reason", "detail"
        ),
    )


def _split_fields(record_expr: str) -> Column:
    quote_aware_split = regexp_extract_all(
        expr(f"{record_expr} || ','"), lit(rf"\G({_FIELD}),"), 1
    )
    return when(expr(record_expr).contains('"'), quote_aware_split).otherwise(
        split(expr(record_expr), ",")
    )


def _unquote(field: Column) -> Column:
    quoted_prefix_pattern = rf"\A{_QUOTED}"
    unescaped = replace(
        regexp_extract(field, quoted_prefix_pattern, 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, quoted_prefix_pattern, "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
