"""Tests for input readers, intermediate tables, quarantine output and the CLI."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from settlebook import cli
from settlebook.config import MARCH_CLOSE
from settlebook.plans.journal import publish_journal
from settlebook.plans.payment_files import report_workbooks_export
from settlebook.plans.payments import amount_coercion_audit, payments_report
from settlebook.plans.validation import ledger_inputs_validation
from settlebook.session import run_concurrently
from settlebook.sources.storage import materialize, new_temp_folder, working_tables
from settlebook.sources.tables import (
    SCHEMAS,
    COLUMN_MAPPING_PREFIX,
    InputError,
    read_table,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    day,
    make_df,
    make_movement,
    collect_rows,
    make_sale,
    write_inputs,
)


def test_input_error_identifies_missing_table_or_column(spark, tmp_path):
    with pytest.raises(InputError, match="branches.parquet"):
        read_table(spark, str(tmp_path), "branches")
    pq.write_table(
        make_arrow_table([], "cal_date date"), tmp_path / "treasury_calendar.parquet"
    )
    with pytest.raises(InputError, match="is_business"):
        read_table(spark, str(tmp_path), "treasury_calendar")


def test_catalog_tables_are_cast_to_declared_schema(spark):
    source_df = make_df(
        spark,
        [("x", True, "2024-01-02")],
        "note string, IS_BUSINESS boolean, cal_date string",
    )
    source_df.createOrReplaceGlobalTempView("treasury_calendar")
    calendar_df = read_table(spark, "catalog:global_temp", "treasury_calendar")
    assert calendar_df.dtypes == [("cal_date", "date"), ("is_business", "int")]
    assert collect_rows(calendar_df) == [(day("01-02"), 1)]


def test_maps_custom_input_names_and_writes_catalog_table(spark, tmp_path):
    input_dir = write_inputs(tmp_path)
    session = spark.newSession()
    sources = {
        "bank_movements": (
            "banco",
            make_movement(1, "01-10", 40),
            "bank_id posted_on total platform",
        ),
        "platform_orders": (
            "ventas",
            make_sale(1, "01-09", "A", 40),
            "sold_at branch payout platform",
        ),
    }
    for table, (source_name, row, columns) in sources.items():
        column_map = {column: f"Campo {n}" for n, column in enumerate(columns.split())}
        arrow_table = (
            make_arrow_table([row], SCHEMAS[table])
            .select(list(column_map))
            .rename_columns(column_map)
        )
        pq.write_table(arrow_table, tmp_path / f"{source_name}.parquet")
        session.conf.set(f"{COLUMN_MAPPING_PREFIX}{table}", source_name)
        for column, source_column in column_map.items():
            session.conf.set(f"{COLUMN_MAPPING_PREFIX}{table}.{column}", source_column)
    for _ in range(2):
        publish_journal(session, input_dir, MARCH_CLOSE, table="diario")
    journal_df = spark.newSession().sql("SELECT outcome, debit, credit FROM diario")
    assert_same_rows(journal_df, [("exact", 40, 0), ("exact", 0, 40)])


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_temp_folder(configured_session, "step").startswith(
        "hdfs:///shared/settlebook/step-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_folder(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_working_tables_context_cleans_up_only_its_own_tables(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    outer_df = materialize(spark.range(3), "before")
    with working_tables() as retain:
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df, "inside"))
        retained_df = retain(inner_df, "kept")
        assert exists_on_disk(inner_df)
    assert (
        exists_on_disk(outer_df)
        and exists_on_disk(retained_df)
        and not exists_on_disk(inner_df)
    )


@pytest.mark.parametrize(
    "job, folder",
    [(payments_report, "payments_report"), (report_workbooks_export, "workbooks")],
)
def test_does_not_overwrite_unmanaged_files(spark, awkward_dir, tmp_path, job, folder):
    unmanaged_file = tmp_path / folder / "notes.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError, match=folder):
        job(spark, awkward_dir, output=tmp_path)
    assert unmanaged_file.read_text() == "keep"


def test_invalid_rows_are_quarantined(spark, tmp_path):
    orders = [
        make_sale(1, "01-09", "Sur", 5),
        make_sale(2, "01-09", "Sur", 5),
        make_sale(2, "2031-01-01", None, 5),
    ]
    payments = [
        ("a", n, 1, "x", text) for n, text in enumerate(["5", None, " $5 ", "five"])
    ]
    input_dir = write_inputs(
        tmp_path / "tables", platform_orders=orders, payments=payments
    )
    ledger_inputs_validation(spark, input_dir, tmp_path)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/platform_orders"),
        [
            (*orders[1], ["repeated_order"]),
            (*orders[2], ["null_branch", "repeated_order", "outside_calendar"]),
        ],
    )
    amount_coercion_audit(spark, input_dir, tmp_path)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/amount_quarantine"),
        [(*payments[2], "formatted"), (*payments[3], "unparseable")],
    )


def test_cli_passes_settings_and_writes_result(spark, tmp_path):
    movements = [
        make_movement(1, "01-10", 5, "KOMELU"),
        make_movement(2, "02-12", 7, "KOMELU"),
        make_movement(3, "02-12", 9),
    ]
    input_dir = write_inputs(tmp_path / "tables", bank_movements=movements)
    options = (
        "--as-of 2024-04-02 --platforms KOMELU --first-point 1 --interval 2.50".split()
    )
    cli.main(
        [
            "deposit_audit_sample",
            "--tables",
            input_dir,
            "--output",
            str(tmp_path),
            *options,
        ]
    )
    result_df = spark.read.parquet(f"{tmp_path}/results/deposit_audit_sample")
    assert collect_rows(result_df, "bank_id", "hits") == [(2, 3)]


def test_cli_help_lists_jobs():
    assert "settlement_journal" in cli.build_parser().format_help()
