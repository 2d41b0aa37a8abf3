"""Read Excel workbooks in parallel and export DataFrames as workbooks."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import ascii_uppercase
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when
from pyspark.sql.types import NumericType, StructType

from settlebook.functions.text import null_if_missing
from settlebook.operators.ordered import rank_in_few_groups
from settlebook.session import register_pickle_by_value, get_shuffle_partitions
from settlebook.sources.inbox import Inbox, LoadResult
from settlebook.sources.sinks import claim_and_clear
from settlebook.sources.storage import SharedPath, materialize
from settlebook.sources.task_files import TaskFolder
from settlebook.sources.xlsx import MAX_SHEET_ROWS, read_first_sheet, pack_sheet

register_pickle_by_value(__name__)

MAX_DATA_ROWS = MAX_SHEET_ROWS - 1
_ROWS_PER_BATCH = 10_000


def read_workbooks(
    spark: SparkSession, folder: Inbox | str, columns: Mapping[str, str]
) -> LoadResult:
    """Read the first sheet of every workbook in a folder; see `parse_workbooks`."""
    return parse_workbooks(Inbox.at(folder).read(spark), columns)


def parse_workbooks(files_df: DataFrame, columns: Mapping[str, str]) -> LoadResult:
    """Parse each workbook's first sheet into string columns, plus `source_file` and `source_row`.

    `columns` maps the expected headers in row 1 to column names. Blank rows are preserved unless
    they are trailing. Empty cells, errors and missing-value tokens become null. A rejected file
    produces no rows and has the reason 'hidden', 'unreadable' or 'missing_column'.
    """
    sheets_df = files_df.select("source_file", "content").mapInArrow(
        partial(_decode_workbooks, list(columns)),
        "source_file string, source_row bigint, cells array<string>, reason string, detail string",
    )
    sheets_df = materialize(sheets_df, "sheets")
    cell_columns = (
        null_if_missing(expr(f"cells[{index}]")).alias(name)
        for index, name in enumerate(columns.values())
    )
    return LoadResult(
        rows=sheets_df.filter("reason is null").select(
            "source_file", "source_row", *cell_columns
        ),
        rejected=sheets_df.filter("reason is not null").select(
            "source_file", "reason", "detail"
        ),
    )


def _decode_workbooks(
    headers: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    record_type = pa.struct(
        {
            "source_file": pa.string(),
            "source_row": pa.int64(),
            "cells": pa.list_(pa.string()),
            "reason": pa.string(),
            "detail": pa.string(),
        }
    )
    records = []
    for batch in batches:
        for file_name, content in zip(*batch.columns):
            for record in _iter_sheet_records(
                file_name.as_py(), content.as_py(), headers
            ):
                records.append(record)
                if len(records) == _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(records, record_type)
                    )
                    records = []
    yield pa.RecordBatch.from_struct_array(pa.array(records, record_type))


def _iter_sheet_records(
    file_name: str, content: bytes | None, headers: list[str]
) -> Iterator[tuple]:
    if content is None:
        yield file_name, None, None, "hidden", None
        return
    try:
        rows = {
            row_number: cells
            for row_number, cells in read_first_sheet(content)
            if cells
        }
    except MemoryError:
        raise
    except Exception as error:
        # Exception types vary by decompressor and parser, and a bad file must not fail the load.
        yield file_name, None, None, "unreadable", ascii(error)
        return
    first_column_by_header = {
        text: column for column, text in sorted(rows.get(1, {}).items(), reverse=True)
    }
    if missing := [
        header for header in headers if header not in first_column_by_header
    ]:
        yield file_name, None, None, "missing_column", ", ".join(missing)
        return
    column_numbers = [first_column_by_header[header] for header in headers]
    for row_number in range(2, max(rows) + 1):
        yield file_name, row_number, list(
            map(rows.get(row_number, {}).get, column_numbers)
        ), None, None


def write_workbooks(
    rows: DataFrame,
    folder: str,
    columns: Mapping[str, str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    rows_per_file: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Export `rows` as one series of workbooks per group, overwriting any previous export.

    `columns` maps output headers to column names. Each group is sorted by `order_by` and split
    into workbooks that are written in parallel, so a large group is spread across many tasks.
    Returns a manifest: group keys, `file_no`, `row_count`, `first_<order_by column>`, `file_name`.
    """
    if not 0 < rows_per_file <= MAX_DATA_ROWS or len(columns) > len(ascii_uppercase):
        raise ValueError(
            f"a workbook takes 1 to {MAX_DATA_ROWS} rows and the columns A to Z"
        )
    spark = rows.sparkSession
    file_keys = [*partition_by, "file_no"]
    numbered_df = rank_in_few_groups(rows, partition_by, order_by).selectExpr(
        "*",
        f"int((occurrence - 1) div {rows_per_file} + 1) as file_no",
        f"(occurrence - 1) % {rows_per_file} + 2 as sheet_row",
    )
    first_row_columns = {f"first_{column}": column for column in order_by}
    manifest_entry = struct(
        *file_keys,
        *(col(column).alias(name) for name, column in first_row_columns.items()),
        _build_file_name(partition_by).alias("file_name"),
    )
    sheet_rows_df = (
        numbered_df.repartition(get_shuffle_partitions(spark), *file_keys)
        .sortWithinPartitions(*file_keys, "sheet_row")
        .select(
            when(expr("sheet_row = 2"), manifest_entry),
            _build_row_xml(rows, list(columns.values())),
        )
        .toDF("entry", "xml")
    )
    claim_and_clear(spark, folder)
    write_partition = partial(
        _write_sheets, SharedPath(spark, folder).uri(), list(columns)
    )
    schema = StructType([sheet_rows_df.schema["entry"]]).add("row_count", "long")
    manifest_df = materialize(
        sheet_rows_df.mapInArrow(write_partition, schema), "manifest"
    )
    SharedPath(spark, f"{folder}/_SUCCESS").touch()
    return manifest_df.select("entry.*", "row_count").select(
        *file_keys, "row_count", *first_row_columns, "file_name"
    )


def _build_file_name(partition_by: Sequence[str]) -> Column:
    """Build a path-safe file name, with a hash to avoid collisions between similar group keys."""
    parts = ["'report'"]
    if partition_by:
        group_keys = ", ".join(partition_by)
        parts.append(
            f"regexp_replace(left(concat_ws(' ', {group_keys}), 40), '[^A-Za-z0-9]+', '_')"
        )
        parts.append(f"left(sha2(to_json(struct({group_keys})), 256), 20)")
    return expr(
        f"concat_ws('-', {', '.join(parts)}, format_string('%05d.xlsx', file_no))"
    )


def _build_row_xml(rows: DataFrame, names: Sequence[str]) -> Column:
    """Build the `<row>` element for a sheet row, omitting nulls and writing infinities as text."""
    cells = []
    for letter, name in zip(ascii_uppercase, names):
        cell_prefix = f"""'<c r="{letter}', sheet_row"""
        if isinstance(rows.schema[name].dataType, NumericType):
            numeric_cell = f"""concat({cell_prefix}, '"><v>', {name}, '</v></c>')"""
            cells.append(
                f"if(abs(double({name})) < double('inf'), {numeric_cell}, null)"
            )
            text = (
                f"decode(double({name}), double('inf'), 'inf', double('-inf'), '-inf')"
            )
        else:
            text = _escape_xml_sql(f"string({name})")
        inline_string_prefix = """'" t="inlineStr"><is><t xml:space="preserve">'"""
        cells.append(
            f"concat({cell_prefix}, {inline_string_prefix}, {text}, '</t></is></c>')"
        )
    return expr(
        f"""concat_ws('', '<row r="', sheet_row, '">', {", ".join(cells)}, '</row>')"""
    )


def _escape_xml_sql(text: str) -> str:
    """Build a SQL expression that XML-escapes `text` and preserves literal `_xHHHH_` sequences."""
    text = f"regexp_replace({text}, '_(?=x[0-9A-Fa-f]{{4}})', '_x005F_')"
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        (r"\r", "&#13;"),
    ):
        text = f"replace({text}, '{character}', '{entity}')"
    return text


def _write_sheets(
    uri: str, headers: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted row elements into workbooks, starting a new file at each manifest entry.

    Each workbook is renamed into place only once complete, and task retries write the same names.
    """
    header_cells = (
        f'<c r="{letter}1" t="inlineStr"><is><t>{escape(header)}</t></is></c>'
        for letter, header in zip(ascii_uppercase, headers)
    )
    header_row = f'<row r="1">{"".join(header_cells)}</row>'

    folder = TaskFolder(uri)
    entries = []
    row_counts = []

    def iter_xml_chunks() -> Iterator[tuple[int, str]]:
        for batch in batches:
            is_file_start, xml_rows = (
                batch["entry"].is_valid().to_pylist(),
                batch["xml"].to_pylist(),
            )
            offsets = [
                index
                for index, is_start in enumerate(is_file_start)
                if is_start or not index
            ]
            for start, end in zip(offsets, [*offsets[1:], len(xml_rows)]):
                if is_file_start[start]:
                    entries.append(batch["entry"].take([start]))
                    row_counts.append(0)
                row_counts[-1] += end - start
                yield len(entries) - 1, "".join(xml_rows[start:end])

    for file_index, chunks in groupby(iter_xml_chunks(), key=itemgetter(0)):
        with folder.create(entries[file_index][0]["file_name"].as_py()) as file:
            pack_sheet(chain([header_row], map(itemgetter(1), chunks)), file)
        yield pa.record_batch(
            {"entry": entries[file_index], "row_count": [row_counts[file_index]]}
        )
