"""Tests for workbook and CSV ingestion and for workbook export."""

from __future__ import annotations

import io
import logging
import math
import tracemalloc
import zipfile
from collections import defaultdict
from datetime import datetime
from xml.etree import ElementTree

import pytest

from settlebook.config import Settings
from settlebook.operators.payments import REPORT_HEADERS
from settlebook.plain_sql import load_plain_sql
from settlebook.plans import payment_files
from settlebook.sources import workbooks
from settlebook.sources.delimited import read_delimited
from settlebook.sources.inbox import Inbox, unpack_archive
from settlebook.sources.tables import InputError
from settlebook.sources.task_files import to_arrow_uri
from settlebook.sources.workbooks import read_workbooks
from settlebook.sources.xlsx import read_first_sheet, pack_sheet
from settlebook.streaming.workbooks import start_workbook_report, stream_workbook_inbox
from tests.spreadsheets import (
    catalog_in,
    make_payment_workbook,
    payments_in,
    read_sheet_cells,
    text_cell,
    text_row,
    make_workbook,
)
from tests.support import (
    DEFAULT_LOADED_AT,
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def unpacked(spark, sample_dir, tmp_path_factory):
    """DuckDB connection with both payment tables, parsed from the sample by the test readers."""
    sample_db = connect_duckdb(sample_dir)

    def parse_files(table, parser):
        files = sample_db.execute(
            f"SELECT source_file, content FROM {table}"
        ).fetchall()
        return [row for file in files for row in parser(*file)]

    return connect_duckdb(
        write_inputs(
            tmp_path_factory.mktemp("unpacked"),
            payments=parse_files("payment_workbooks", payments_in),
            payment_catalog=[
                row[2:] for row in parse_files("catalog_files", catalog_in)
            ],
        )
    )


def test_loads_sample_workbooks(spark, sample_dir, unpacked):
    loaded_df = payment_files.payment_workbooks_load(spark, sample_dir)
    assert_same_rows(loaded_df, unpacked.execute("FROM payments").fetchall())


def test_loads_sample_catalog_files(spark, sample_dir):
    files = (
        connect_duckdb(sample_dir)
        .execute("SELECT source_file, content FROM catalog_files")
        .fetchall()
    )
    loaded_df = payment_files.catalog_files_load(spark, sample_dir)
    assert_same_rows(loaded_df, [row for file in files for row in catalog_in(*file)])


@pytest.mark.parametrize(
    "job", [payment_files.payments_report_from_files, stream_workbook_inbox]
)
def test_report_from_sample_files_is_idempotent(
    spark, sample_dir, unpacked, tmp_path, job
):
    expected = unpacked.execute(load_plain_sql("payments_report")).fetchall()
    for _ in range(2):
        assert_same_rows(job(spark, sample_dir, output=tmp_path), expected)


def test_parses_all_cell_types_and_rejects_invalid_workbooks(spark, tmp_path):
    shared_strings = "<si><r><t>Ren</t></r><r><t>ta </t></r><rPh><t>sound</t></rPh></si><si><t/></si>"
    rows = [
        text_row(1, "Monto", "Nota", "Id", "Descripcion", "Id"),
        '<row r="2"><c r="A2"><f>2*6</f><v>12.50</v></c><c r="C2"><v>7.0</v></c>'
        '<c r="D2" t="s"><v>0</v></c><c r="E2"><v>9</v></c></row>',
        '<row><c t="e"><v>#REF!</v></c><c/><c><v>7.5</v></c><c t="b"><v>1</v></c></row>',
        text_row(5, "N/A", "", "-3", "a_x000D_b"),
        f'<row r="6">{text_cell("AB6", "only a note")}</row>',
        '<row r="8"><c r="A8" t="s"><v>1</v></c></row>',
    ]
    # All files except the first two are intentionally invalid.
    files = {
        "2024/full.xlsx": make_workbook("".join(rows), shared_strings),
        "header only.xlsx": make_payment_workbook(),
        "cut.xlsx": make_payment_workbook(("1", "a", "2"))[:-40],
        "torn.xlsx": make_workbook(rows[0] + rows[3] + "<row>"),
        "letter.xlsx": b"no workbook",
        "other.xlsx": make_workbook(
            text_row(1, "Id", "descripcion", "Monto") + rows[3]
        ),
        "blank.xlsx": make_workbook(""),
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)

    loaded_df = payment_files.load_workbook_folder(
        spark, tmp_path / "in", str(tmp_path)
    )
    expected_cells = [
        (7, "Renta ", "12.50"),
        (None, "True", None),
        (None,) * 3,
        (-3, "a\rb", None),
        (None,) * 3,
    ]
    assert_same_rows(
        loaded_df,
        [("2024/full.xlsx", n, *row) for n, row in enumerate(expected_cells, 2)],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/raw_payments_rejected")
    assert dict(collect_rows(rejected_df, "source_file", "reason")) == {
        **dict.fromkeys(["cut.xlsx", "torn.xlsx", "letter.xlsx"], "unreadable"),
        **dict.fromkeys(["other.xlsx", "blank.xlsx"], "missing_column"),
    }


def test_batch_and_streaming_load_or_reject_every_file(spark, tmp_path):
    # This ZIP archive is intentionally corrupted below.
    zip_buffer = io.BytesIO()
    inbox_dir = tmp_path / "in"
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_LZMA) as archive:
        archive.writestr("_rels/.rels", "<a/>" * 500)
    valid_workbook = make_payment_workbook(("1", "a", "2"))
    files = {
        "good.xlsx": (valid_workbook, None),
        "empty.xlsx": (b"", "unreadable"),
        "lzma.xlsx": (
            zip_buffer.getvalue()[:50] + b"\xff" * 9 + zip_buffer.getvalue()[59:],
            "unreadable",
        ),
        "_marzo.xlsx": (valid_workbook, "hidden"),
        ".old/abril.xlsx": (valid_workbook, "hidden"),
    }
    (inbox_dir / ".old").mkdir(parents=True)
    for name, (content, _) in files.items():
        (inbox_dir / name).write_bytes(content)

    assert (
        payment_files.load_workbook_folder(spark, inbox_dir, str(tmp_path)).count() == 1
    )
    catalog_df = make_df(spark, [], "payment_catalog")
    output_dir = str(tmp_path)
    start_workbook_report(
        Inbox.at(inbox_dir), catalog_df, Settings(), output_dir, None, 2
    ).awaitTermination()
    expected = [(name, reason) for name, (_, reason) in files.items() if reason]
    for table in ("raw_payments_rejected", "inbox_rejected"):
        rejected_df = spark.read.parquet(f"{output_dir}/{table}")
        assert_same_rows(rejected_df.select("source_file", "reason"), expected)


def test_to_arrow_uri_translates_hadoop_specific_schemes():
    assert to_arrow_uri("s3a://bucket/in%20box") == "s3://bucket/in%20box"
    assert to_arrow_uri("hdfs://host:8020/in") == "hdfs://host:8020/in"


def test_parses_csv_edge_cases_and_rejects_invalid_files(spark, tmp_path):
    long_text = 'x"\n,' * 50_000
    # The last five files are intentionally invalid.
    files = {
        "a.csv": '\N{BOM}\r\n"Categoria",Nota,Id\r\n"a, ""b""\r\nc",,1\r\n\r\n 5" ,x,7.0,extra\r\n'
        '"NA",,"-2"\nshort\n""\n,, 3',
        "long.csv": 'Id,Categoria\n1,"' + long_text.replace('"', '""') + '"\n',
        "header.csv": "Id,Categoria\n",
        "open.csv": 'Id,Categoria\n1,renta\n2,"sin ""fin\n3,agua\n',
        "semicolons.csv": "Id;Categoria\n1;renta\n",
        "spaced.csv": "Id, Categoria\n1,renta\n",
        "lines.csv": "\n\n",
        "empty.csv": "",
    }
    data_dir = write_inputs(
        tmp_path,
        catalog_files=[(name, DEFAULT_LOADED_AT, text) for name, text in files.items()],
    )
    loaded_df = payment_files.catalog_files_load(spark, data_dir, tmp_path)
    records = [
        (1, 'a, "b"\r\nc'),
        (7, ' 5" '),
        (-2, None),
        (None, "short"),
        (None, None),
        (None, None),
    ]
    expected = [("a.csv", n, *record) for n, record in enumerate(records, 2)]
    assert_same_rows(loaded_df, [*expected, ("long.csv", 2, 1, long_text)])
    rejected_df = spark.read.parquet(f"{tmp_path}/raw_catalog_rejected")
    assert dict(collect_rows(rejected_df, "source_file", "reason")) == {
        "open.csv": "unclosed_quote",
        **dict.fromkeys(["semicolons.csv", "spaced.csv"], "missing_column"),
        **dict.fromkeys(["lines.csv", "empty.csv"], "missing_column"),
    }


def test_unpack_archive_round_trips_arbitrary_file_names(spark, tmp_path):
    names = [
        "a b+c.csv",
        "../up",
        "_x",
        ".y",
        "ñ:[*]%41@",
        "x" * 600,
        "",
        "a=1/b.gz",
        "c._COPYING_",
    ]
    files = [(name, f"content {n}".encode()) for n, name in enumerate(names)]
    archive_df = make_df(spark, files, "source_file string, content binary")
    assert_same_rows(
        unpack_archive(archive_df, f"{tmp_path}/in box").read(spark), files
    )
    marker_files = {".in box.settlebook", "..in box.settlebook.crc"}
    assert {path.name for path in tmp_path.iterdir()} - marker_files == {"in box"}


def test_read_delimited(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Id,Precio,Categoria\n1,2,"a ""b"", c"\nNA,2.5,null\n3,, x\n'
    )
    inferred_df = read_delimited(spark, str(tmp_path))
    assert inferred_df.dtypes == [
        ("Id", "bigint"),
        ("Precio", "double"),
        ("Categoria", "string"),
    ]
    assert_same_rows(
        inferred_df, [(1, 2.0, 'a "b", c'), (None, 2.5, None), (3, None, " x")]
    )
    assert_same_rows(
        read_delimited(spark, str(tmp_path), "Precio int"), [(2,), (None,), (None,)]
    )
    with pytest.raises(InputError, match="Monto"):
        read_delimited(spark, str(tmp_path), "Monto double")


def read_exported_rows(path) -> list[tuple]:
    """Read an exported workbook's data rows, with numeric cells as floats and text as strings."""
    with zipfile.ZipFile(path) as archive:
        for name in archive.namelist():
            ElementTree.fromstring(archive.read(name))
    raw_cells = read_sheet_cells(path.read_bytes())
    cells = {
        ref: text if cell_type else float(text)
        for ref, (cell_type, text) in raw_cells.items()
    }
    assert {column for _, column in cells} == set("ABCDE")
    rows = [
        tuple(cells.get((n, c)) for c in "ABCDE") for n in range(1, max(cells)[0] + 1)
    ]
    assert rows[0] == ("Id", "Descripcion", "Monto", "Categoria", "MontoIva")
    return rows[1:]


def test_export_writes_report_rows_in_order(
    spark, awkward_dir, tmp_path, any_group_size
):
    manifest = payment_files.report_workbooks_export(
        spark, awkward_dir, output=tmp_path, rows_per_file=40
    ).collect()
    rows_by_category = defaultdict(list)
    query = (
        f"FROM ({load_plain_sql('payments_report')}) ORDER BY source_file, source_row"
    )
    for row in connect_duckdb(awkward_dir).execute(query).fetchall():
        rows_by_category[row[5]].append(row)

    def to_cell_value(value):
        return (
            str(value)
            if value in (math.inf, -math.inf)
            else None if value == "" else value
        )

    assert sum(entry.row_count for entry in manifest) == sum(
        map(len, rows_by_category.values())
    )
    for entry in manifest:
        rows = rows_by_category[entry.category][40 * (entry.file_no - 1) :][:40]
        assert (entry.first_source_file, entry.first_source_row) == rows[0][:2]
        assert entry.row_count == len(rows)
        exported_rows = read_exported_rows(tmp_path / "workbooks" / entry.file_name)
        assert exported_rows == [tuple(map(to_cell_value, row[2:])) for row in rows]


def test_export_round_trips_and_removes_stale_files(spark, tmp_path):
    texts = [
        "a\x01b\r\nc",
        "_x0041_",
        "_x0041\x02z",
        "<&>]]>",
        "=1+1",
        "007",
        "😀" * 9000,
    ]
    payments = [("a.xlsx", n, 2**62 + n, text, "0.1") for n, text in enumerate(texts)]
    data_dir = write_inputs(tmp_path / "tables", payments=payments)
    for rows_per_file in (1, 100):
        manifest_df = payment_files.report_workbooks_export(
            spark, data_dir, output=tmp_path, rows_per_file=rows_per_file
        )
    visible_files = [(path.name,) for path in (tmp_path / "workbooks").glob("[!._]*")]
    assert collect_rows(manifest_df, "file_name") == visible_files
    reloaded_df = read_workbooks(spark, tmp_path / "workbooks", REPORT_HEADERS).rows
    assert_same_rows(
        reloaded_df.select("id", "description", "amount", "category"),
        [(str(row[2]), row[3], "0.1", None) for row in payments],
    )


def test_failed_export_and_rerun_leave_no_partial_files(spark, tmp_path):
    payments = [("a.xlsx", n, n, f"pago {n}", "1") for n in range(12)]
    data_dir = write_inputs(tmp_path / "tables", payments=payments)

    def failing_pack_sheet(rows, target):
        rows = list(rows)
        if "pago 7" in rows[-1]:
            target.write(b"half a workbook")
            raise OSError("stopped by the test")
        pack_sheet(rows, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(workbooks, "pack_sheet", failing_pack_sheet)
        payment_files.report_workbooks_export(
            spark, data_dir, output=tmp_path, rows_per_file=1
        )
    assert all(
        len(read_exported_rows(path)) == 1 for path in tmp_path.glob("workbooks/*.xlsx")
    )
    assert not (tmp_path / "workbooks" / "_SUCCESS").exists()

    manifest_df = payment_files.report_workbooks_export(
        spark, data_dir, output=tmp_path, rows_per_file=5
    )
    output_files = sorted(tmp_path.glob("workbooks/[!._]*"))
    assert_same_rows(
        manifest_df.select("file_name"), [(path.name,) for path in output_files]
    )
    assert [
        row[0] for path in output_files for row in read_exported_rows(path)
    ] == list(range(12))


def test_pack_sheet_round_trips_large_sheet():
    text = "x" * 30_000
    buffer = io.BytesIO()
    pack_sheet((text_row(row_number, text) for row_number in range(1, 3001)), buffer)
    assert list(read_first_sheet(buffer.getvalue())) == [
        (n, {1: text}) for n in range(1, 3001)
    ]


def test_pack_sheet_uses_bounded_memory():
    tracemalloc.start()
    try:
        pack_sheet(
            (text_row(n, "pago 💶 " * 5_000) for n in range(1, 1001)), io.BytesIO()
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 10_000_000


def test_payments_report_end_to_end(spark, tmp_path, caplog):
    workbook_dir, catalog_dir, output_dir = (
        tmp_path / name for name in ("books", "lists", "output")
    )
    workbook_dir.mkdir()
    catalog_dir.mkdir()
    payments = [("1", "  Pago A ", "100"), ("3", "X", "1,000"), ("", "Y", "-1e3")]
    (workbook_dir / "march.xlsx").write_bytes(make_payment_workbook(*payments))
    (catalog_dir / "ids.csv").write_text("Id,Categoria\n1,renta\n1,renta\nNA,varios\n")
    with caplog.at_level(logging.INFO, "settlebook"):
        payment_files.run_payments_report(
            spark, workbook_dir, catalog_dir, str(output_dir), Settings(tax_rate=0.25)
        )
    (report_path,) = (output_dir / "workbooks").glob("*.xlsx")
    assert read_exported_rows(report_path) == [
        (1, "pago a", 100, "renta", 25),
        (1, "pago a", 100, "renta", 25),
        (3, "x", 0, None, 0),
        (None, "y", -1000, "varios", -250),
    ]
    assert (
        "  Pago A " in caplog.text
        and "varios" in caplog.text
        and str(output_dir) in caplog.text
    )


def test_intake_audit(spark, tmp_path):
    valid_workbook = make_payment_workbook(
        ("1", "a", "2.5"), ("x", "b", "inf"), ("2", "c", "$4")
    )
    files = [
        ("b.xlsx", datetime(2024, 1, 2), valid_workbook),
        ("a.xlsx", datetime(2024, 1, 3), valid_workbook),
        ("c.xlsx", datetime(2024, 1, 2), valid_workbook),
        ("header.xlsx", DEFAULT_LOADED_AT, make_payment_workbook()),
        ("other.xlsx", DEFAULT_LOADED_AT, make_workbook(text_row(1, "Id"))),
        ("empty.xlsx", DEFAULT_LOADED_AT, b""),
    ]
    assert_same_rows(
        payment_files.workbook_intake_audit(
            spark, write_inputs(tmp_path, payment_workbooks=files)
        ),
        [
            ("b.xlsx", "ok", 3, 1, 2.5, None),
            ("a.xlsx", "ok", 3, 1, 2.5, "b.xlsx"),
            ("c.xlsx", "ok", 3, 1, 2.5, "b.xlsx"),
            ("header.xlsx", "ok", 0, 0, 0.0, None),
            ("other.xlsx", "missing_column", 0, 0, 0.0, None),
            ("empty.xlsx", "unreadable", 0, 0, 0.0, None),
        ],
    )


def test_catalog_upsert(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "tables",
        payment_catalog=[
            (1, "b"),
            (1, "a"),
            (1, None),
            (2, "x"),
            (3, None),
            (4, "y"),
            (None, "z"),
        ],
        catalog_files=[
            (
                "z.csv",
                datetime(2024, 1, 1),
                "Id,Categoria\n2,early\n4,early\n,nobody\n",
            ),
            ("a.csv", datetime(2024, 2, 1), "Id,Categoria\n2,late\n3,\n5,first\n"),
            ("b.csv", datetime(2024, 2, 1), "Id,Categoria\n5,second\n5,third\n4,NA\n"),
        ],
    )
    expected = [
        (1, "a", "a", "kept"),
        (2, "late", "x", "updated"),
        (3, None, None, "unchanged"),
        (4, None, "y", "updated"),
        (5, "third", None, "inserted"),
    ]
    assert_same_rows(payment_files.catalog_upsert(spark, data_dir, tmp_path), expected)
    rerun_df = payment_files.catalog_upsert(spark, data_dir, tmp_path)
    assert {row.action for row in rerun_df.collect()} == {"kept", "unchanged"}
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/catalog"), [row[:2] for row in expected]
    )
    null_id_df = spark.read.parquet(f"{tmp_path}/catalog_without_id")
    assert_same_rows(null_id_df.select("category"), [("nobody",), ("z",)])
