"""Tests for the command-line interface."""

from pathlib import Path

import pandas as pd
import pytest

from lanewise import cli
from lanewise.commands import commands
from lanewise.measures.definitions import MEASURES
from lanewise.measures.fields import FIELD_SOURCES
from tests.comparing import query_sql_model


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    yield
    spark.sparkContext.setLogLevel("OFF")


def test_help_lists_commands_with_descriptions():
    help_text = " ".join(cli.build_parser().format_help().split())
    assert "kpi_global The headline KPIs of the whole business." in help_text
    assert all(
        name in help_text
        for name in (
            "run_full_refresh",
            "stream_order_intake",
            "import_csv_extracts",
            "run_sql",
        )
    )


def test_passes_options_to_command_and_exports_result(messy, tmp_path, capsys):
    options = [
        "--measures",
        "total_orders",
        "--filters",
        '{"region": ["Africa", null]}',
        "--export",
        str(tmp_path),
    ]
    assert cli.main(["evaluate_measures_ad_hoc", messy, *options]) == 0
    [(expected,)] = query_sql_model(
        messy, "SELECT count(*) FROM clean WHERE region = 'Africa' OR region IS NULL"
    )
    [csv_path] = (tmp_path / "evaluate_measures_ad_hoc").glob("*.csv")
    assert pd.read_csv(csv_path).to_dict("list") == {"total_orders": [expected]}
    assert f"{expected}|" in capsys.readouterr().out


def test_missing_input_prints_one_line_error_and_exits_nonzero(tmp_path, capsys):
    assert cli.main(["clean_orders", str(tmp_path)]) == 1
    assert (
        capsys.readouterr().err
        == f"lanewise: Input not found: {tmp_path}/raw_orders.parquet\n"
    )


@pytest.mark.parametrize(
    ("page", "names"),
    [("commands", commands()), ("measures", [*MEASURES, *FIELD_SOURCES])],
)
def test_all_commands_measures_and_fields_are_documented(page, names):
    doc_text = (Path(__file__).parents[1] / "docs" / f"{page}.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in names if f"`{name}`" not in doc_text] == []
