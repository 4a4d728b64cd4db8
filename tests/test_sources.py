"""Test file I/O and the shared scratch directory."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from lanewise.errors import MalformedInputError, MissingColumnsError, MissingInputError
from lanewise.jobs import ingest
from lanewise.reports.kpis import kpi_by_category
from lanewise.schemas import EXTRACT_KEYS
from lanewise.session import run_together
from lanewise.sources import scratch
from lanewise.sources.csv_files import read_csv_extract, read_file_lines
from lanewise.sources.raw import read_raw
from lanewise.sources.tables import write_csv
from tests.building import make_df, order, make_raw_table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.messy import FILES


@pytest.fixture
def splitting(spark):
    """Return a session that splits even small files into many input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    session.conf.set("spark.sql.files.openCostInBytes", 100)
    return session


def test_read_raw_normalizes_column_names_and_reports_missing_columns(spark, tmp_path):
    table = make_raw_table("raw_orders", [order("A")])
    unnormalized_names = [
        f" {name.title().replace('_', '-')} " for name in table.column_names
    ]
    pq.write_table(
        table.rename_columns(unnormalized_names), tmp_path / "raw_orders.parquet"
    )
    pq.write_table(table, tmp_path / "raw_carriers.parquet")
    assert (
        read_raw(spark, str(tmp_path), "raw_orders").first().asDict()
        == table.to_pylist()[0]
    )
    with pytest.raises(
        MissingColumnsError, match="carrier_name, carrier_type, service_level"
    ):
        read_raw(spark, str(tmp_path), "raw_carriers")


def test_line_numbers_are_preserved_across_splits(splitting, tmp_path):
    line_counts = {"long.txt": 9000, "short.txt": 3, "middle.txt": 2500}
    for name, line_count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\r\n" for line_no in range(1, line_count + 1))
        )
    lines = read_file_lines(splitting, str(tmp_path)).collect()
    assert len(lines) == sum(line_counts.values())
    assert all(
        line.line_text == f"{Path(line.file_name).name} {line.line_no}"
        for line in lines
    )


def test_folder_ingestion_matches_line_table_ingestion(spark, messy, tmp_path):
    (tmp_path / "in").mkdir()
    for name, lines in FILES.items():
        (tmp_path / "in" / name).write_text("\n".join(lines), encoding="utf-8")
    from_files_df = ingest.ingest_order_folder(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    from_table_df = ingest.ingest_order_files(spark, messy)
    assert_same_rows(
        [row[2:] for row in from_files_df.collect()],
        [row[2:] for row in from_table_df.collect()],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected_lines")).select(
        "line_no", "line_text"
    )
    assert_same_rows(
        rejected_df.collect(),
        [(7, "A3,2024-01-05,x,1,y,one too many"), (8, "A4,2024-01-05,x,1,y,")],
    )


@pytest.mark.parametrize(
    "job",
    [ingest.ingest_order_files, ingest.ingest_order_folder, ingest.import_csv_extracts],
)
def test_missing_input_error_includes_directory_name(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="nowhere"):
        job(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))


def test_csv_import_preserves_records_and_row_order(splitting, small, tmp_path):
    def read_records(directory, table):
        return (
            pq.read_table(f"{directory}/{table}.parquet")
            .sort_by("source_row")
            .drop_columns("source_row")
            .to_pylist()
        )

    for table in EXTRACT_KEYS:
        rows = read_records(small, table)
        with open(
            tmp_path / f"{table.removeprefix('raw_')}.csv",
            "w",
            encoding="utf-8",
            newline="",
        ) as file:
            csv.writer(file).writerows(
                [[name.upper() for name in rows[0]], *[row.values() for row in rows]]
            )
    counts_df = ingest.import_csv_extracts(
        splitting, str(tmp_path), str(tmp_path / "raw"), multi_line=["products.csv"]
    )
    assert {row.rejected_count for row in counts_df.collect()} == {0}
    for table in EXTRACT_KEYS:
        assert read_records(tmp_path / "raw", table) == read_records(small, table)
    assert_matches_sql(
        kpi_by_category(splitting, str(tmp_path / "raw")), "kpi_by_category", small
    )


def write_carriers_file(directory, *records):
    """Write carriers.csv and return its path. The malformed records are synthetic test data."""
    (directory / "carriers.csv").write_text(
        "\n".join(["Carrier ID,carrier_name,carrier_type,service_level", *records])
    )
    return str(directory / "carriers.csv")


def test_malformed_lines_are_rejected_without_losing_valid_lines(splitting, tmp_path):
    malformed_lines = {
        'C1,"Acme,Air,Express': "open quote",
        "C2,Acme, Inc,Air,Express": "number of fields",
    }
    malformed_lines |= {"C3,Acme": "number of fields"}
    valid_lines = [f'D{n},"A ""B"", C",12" Air,' for n in range(3000)]
    accepted_df, rejected_df = read_csv_extract(
        splitting,
        write_carriers_file(tmp_path, *malformed_lines, *valid_lines),
        "raw_carriers",
    )
    expected = [(f"D{n}", 'A "B", C', '12" Air', None) for n in range(3000)]
    assert [row[1:] for row in sorted(accepted_df.collect())] == expected
    assert {
        row.line_text: row.fault for row in rejected_df.collect()
    } == malformed_lines
    with pytest.raises(MissingColumnsError, match="warehouse_id"):
        read_csv_extract(splitting, write_carriers_file(tmp_path), "raw_warehouses")


def test_multi_line_mode_parses_embedded_newlines_and_fails_on_unclosed_quote(
    spark, tmp_path
):
    path = write_carriers_file(
        tmp_path, 'C1,"two\nlines",Air,Express', "C2,Acme, Inc,Air,Express"
    )
    accepted_df, rejected_df = read_csv_extract(
        spark, path, "raw_carriers", multi_line=True
    )
    assert [row.carrier_name for row in accepted_df.collect()] == ["two\nlines"]
    assert [row.line_text for row in rejected_df.collect()] == [
        "C2,Acme, Inc,Air,Express"
    ]
    with pytest.raises(MalformedInputError, match="carriers.csv"):
        read_csv_extract(
            spark,
            write_carriers_file(tmp_path, 'C1,A,B,"open', "C2,A,B,C"),
            "raw_carriers",
            multi_line=True,
        )


def test_large_amounts_export_without_scientific_notation_and_round_trip(
    spark, tmp_path
):
    amounts = [17965085.05, -2e9, 12345678.123456789, 0.1135, 1e300]
    stored_df = write_csv(
        make_df(spark, "x double", [(x,) for x in amounts]).coalesce(1),
        str(tmp_path),
        "amounts",
    )
    [file] = (tmp_path / "amounts").glob("*.csv")
    assert file.read_text().split()[:3] == ["x", "17965085.05", "-2000000000.0"]
    assert [row.x for row in stored_df.collect()] == amounts


def test_intermediate_results_use_shared_scratch_directory_and_can_be_released(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(scratch.SHARED_FOLDER_SETTING, str(tmp_path))
    materialized_df = scratch.materialize(session.range(3, numPartitions=1), "example")
    with scratch.temporary():
        run_together(session, [lambda: scratch.materialize(materialized_df, "passing")])
        scratch.release(session.read.parquet(*materialized_df.inputFiles()))
    [scratch_dir] = tmp_path.iterdir()
    assert (
        scratch_dir.name.startswith("lanewise-example-")
        and materialized_df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_scratch_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "example"
        )
