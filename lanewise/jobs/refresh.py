"""Restartable full refresh: clean, transform, load and export.

Each completed stage writes a manifest with its settings and its input and output fingerprints. A stage
is skipped only if these still match, so changed extracts, a different calendar range or version, a rerun
upstream stage, partially written output or a truncated manifest all trigger a rerun.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import __version__
from lanewise.errors import ControlTotalsError, UnknownNameError
from lanewise.functions.arithmetic import to_double, or_zero
from lanewise.jobs import catalog
from lanewise.jobs.cleaning import run_cleaning_job
from lanewise.jobs.exports import KPI_TABLES, export_kpis
from lanewise.jobs.star_schema import run_star_schema_job
from lanewise.operators.combine import union_by_name
from lanewise.operators.totals import aggregate_totals
from lanewise.plans.dimensions import get_calendar_range
from lanewise.plans.star import CleanStar, StoredStar
from lanewise.reports.kpis import compute_headline_kpis
from lanewise.schemas import MASTER_EXTRACTS, STAR_TABLES
from lanewise.sources import files
from lanewise.sources.raw import raw_path
from lanewise.sources.tables import read_csv, write_table

log = logging.getLogger(__name__)

STAGE_NAMES = ("clean", "transform", "load", "kpi")


@dataclass(frozen=True)
class Stage:
    """A pipeline stage with its input and output paths and an optional check for non-file side effects."""

    run: Callable[[], object]
    control_totals: Callable[[], DataFrame]
    inputs: list[str]
    outputs: list[str]
    in_effect: Callable[[], bool] | None = None
    settings: str = ""


def _compute_control_totals(fact_df: DataFrame) -> DataFrame:
    return aggregate_totals(fact_df).select(
        F.col("total_orders").alias("order_count"),
        "late_orders",
        to_double(or_zero("revenue"), 2).alias("total_revenue"),
        to_double(or_zero("cost"), 2).alias("total_shipping_cost"),
    )


def _build_stages(
    spark: SparkSession, source_dir: str, output_dir: str, database: str | None
) -> dict[str, Stage]:
    kpi_dir = f"{output_dir}/kpi"

    def get_raw_paths(*tables: str) -> list[str]:
        return [raw_path(source_dir, table) for table in tables]

    def get_commit_markers(*tables: str, folder: str = output_dir) -> list[str]:
        return [files.commit_marker_path(f"{folder}/{table}") for table in tables]

    def read_exported_totals() -> DataFrame:
        schema = compute_headline_kpis(StoredStar(spark, output_dir).fact()).schema
        return read_csv(spark, kpi_dir, "kpi_global", schema).selectExpr(
            "total_orders AS order_count",
            "late_orders_count AS late_orders",
            "total_revenue",
            "total_shipping_cost",
        )

    return {
        "clean": Stage(
            run=partial(run_cleaning_job, spark, source_dir, output_dir),
            control_totals=lambda: _compute_control_totals(
                CleanStar(spark, source_dir, output_dir).orders(costs=True)
            ),
            inputs=get_raw_paths("raw_orders", "raw_order_lines"),
            outputs=get_commit_markers(
                "clean_orders", "clean_order_lines", "quality_report"
            ),
        ),
        "transform": Stage(
            run=partial(
                run_star_schema_job, spark, source_dir, output_dir, clean_dir=output_dir
            ),
            control_totals=lambda: _compute_control_totals(
                StoredStar(spark, output_dir).fact()
            ),
            inputs=get_commit_markers("clean_orders", "clean_order_lines")
            + get_raw_paths(*MASTER_EXTRACTS.values()),
            outputs=get_commit_markers(*STAR_TABLES),
            settings="calendar from {} to {}".format(*get_calendar_range(spark)),
        ),
        "load": Stage(
            run=lambda: catalog.load(StoredStar(spark, output_dir), database),
            control_totals=lambda: _compute_control_totals(
                spark.table(catalog.get_qualified_names(spark, database)["fact_orders"])
            ),
            inputs=get_commit_markers(*catalog.PUBLISHED_TABLES),
            outputs=[],
            in_effect=partial(catalog.is_published, spark, output_dir, database),
        ),
        "kpi": Stage(
            run=lambda: export_kpis(StoredStar(spark, output_dir), kpi_dir),
            control_totals=read_exported_totals,
            inputs=get_commit_markers(
                "fact_orders", "analytics", "dim_carrier", "dim_warehouse"
            ),
            outputs=get_commit_markers(*KPI_TABLES, folder=kpi_dir),
        ),
    }


def _fingerprint_paths(spark: SparkSession, paths: list[str]) -> str:
    return "".join(f"{files.fingerprint(spark, path)} {path}\n" for path in paths)


def _has_outputs(spark: SparkSession, stage: Stage) -> bool:
    outputs_exist = all(files.exists(spark, path) for path in stage.outputs)
    return outputs_exist and (stage.in_effect is None or stage.in_effect())


def _run_stage_if_stale(
    spark: SparkSession, stage: Stage, manifest_path: str, force: bool
) -> bool:
    """Run a stage if its manifest is stale or ``force`` is set, and return whether it ran."""
    input_fingerprint = (
        f"{__version__} {stage.settings}\n{_fingerprint_paths(spark, stage.inputs)}"
    )
    if not force and _has_outputs(spark, stage):
        if files.read_text(
            spark, manifest_path
        ) == input_fingerprint + _fingerprint_paths(spark, stage.outputs):
            return False
    files.write_text(spark, manifest_path, "started\n")
    stage.run()
    files.write_text(
        spark,
        manifest_path,
        input_fingerprint + _fingerprint_paths(spark, stage.outputs),
    )
    return True


def run_full_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    start_at: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Bring all four stages up to date and return control totals computed from each stage's output.

    ``start_at`` forces a rerun of that stage and all downstream stages; upstream stages are left
    untouched. The refresh fails if the control totals do not reconcile. ``output_dir`` defaults to
    the database location.
    """
    if start_at not in (None, *STAGE_NAMES):
        raise UnknownNameError("stage", start_at, STAGE_NAMES)
    output_dir = output_dir or catalog.get_persistent_dir(spark, database, "refresh")
    stages = _build_stages(spark, source_dir, output_dir, database)
    for name in STAGE_NAMES[STAGE_NAMES.index(start_at) if start_at else 0 :]:
        did_run = _run_stage_if_stale(
            spark,
            stages[name],
            f"{output_dir}/_receipts/{name}",
            force=start_at is not None,
        )
        log.info("Stage %s %s", name, "finished" if did_run else "was up to date")

    totals_df = union_by_name(
        stage.control_totals().selectExpr(
            f"{stage_no} AS stage_no", f"'{name}' AS stage", "*"
        )
        for stage_no, (name, stage) in enumerate(stages.items(), start=1)
        if _has_outputs(spark, stage)
    )
    totals_df = write_table(totals_df.coalesce(1), output_dir, "control_totals")
    if totals_df.drop("stage_no", "stage").distinct().count() > 1:
        raise ControlTotalsError(
            f"The stages disagree; see {output_dir}/control_totals"
        )
    return totals_df
