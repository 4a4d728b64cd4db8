"""Load stage: publish the stored star schema and its views to the Spark catalog."""

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lanewise.errors import MissingInputError
from lanewise.jobs.star_schema import store_star
from lanewise.operators.combine import union_by_name
from lanewise.plans.star import StoredStar, open_star
from lanewise.plans.views import CATALOG_VIEWS
from lanewise.schemas import DIMENSIONS, PARTITION_COLUMNS, STAR_TABLES
from lanewise.sources import files
from lanewise.sources.scratch import materialize

log = logging.getLogger(__name__)

# Publish dimensions first so that the fact table never references a table that does not exist yet.
PUBLISHED_TABLES = (*DIMENSIONS, "fact_orders")

_SOURCE_PROPERTY = "lanewise.source"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def get_qualified_names(spark: SparkSession, database: str | None) -> dict[str, str]:
    """Return the qualified name of each table and view, defaulting to the session's current database."""
    prefix = _quote_identifier(database or spark.catalog.currentDatabase())
    return {name: f"{prefix}.{name}" for name in (*PUBLISHED_TABLES, *CATALOG_VIEWS)}


def _create_database(spark: SparkSession, database: str | None) -> None:
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")


def get_persistent_dir(spark: SparkSession, database: str | None, name: str) -> str:
    """Return a directory under the database location, so that data files persist as long as their tables."""
    _create_database(spark, database)
    location = spark.catalog.getDatabase(
        _quote_identifier(database or spark.catalog.currentDatabase())
    ).locationUri
    return f"{location}/lanewise-{name}"


def _publish_table(
    spark: SparkSession, table: str, qualified_name: str, path: str
) -> bool:
    """Register an external table over ``path``. Any existing table is dropped, even if there is no replacement."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
    if not files.is_committed(spark, path):
        log.warning("Skipping table %s: nothing complete is stored at %s", table, path)
        return False
    partition_clause = (
        f"PARTITIONED BY ({PARTITION_COLUMNS[table]})"
        if table in PARTITION_COLUMNS
        else ""
    )
    spark.sql(
        f"CREATE TABLE {qualified_name} ({STAR_TABLES[table].toDDL()}) USING parquet {partition_clause}"
        f" LOCATION :path TBLPROPERTIES ('{_SOURCE_PROPERTY}' = :path)",
        args={"path": files.qualify_path(spark, path)},
    )
    if partition_clause:
        spark.catalog.recoverPartitions(qualified_name)
    return True


def _publish_view(spark: SparkSession, qualified_name: str, query: str) -> bool:
    try:
        spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {query}")
    except AnalysisException as error:
        log.warning("Skipping view %s: %s", qualified_name, error.getMessage())
        spark.sql(f"DROP VIEW IF EXISTS {qualified_name}")
        return False
    return True


def publish(
    spark: SparkSession, star_dir: str, database: str | None = None
) -> dict[str, str]:
    """Publish the star schema in ``star_dir`` and return a mapping of published names to object types.

    Tables are registered as external tables, so no data is copied. Missing tables and the views
    that depend on them are skipped with a warning. Temporary views that would shadow a
    published name are dropped.
    """
    _create_database(spark, database)
    qualified_names = get_qualified_names(spark, database)
    for name in qualified_names:
        spark.catalog.dropTempView(name)
    published = {}
    for table in PUBLISHED_TABLES:
        if _publish_table(spark, table, qualified_names[table], f"{star_dir}/{table}"):
            published[table] = "table"
    for view, query in CATALOG_VIEWS.items():
        if _publish_view(spark, qualified_names[view], query.format(**qualified_names)):
            published[view] = "view"
    if not published:
        raise MissingInputError(
            f"Input not found: {star_dir} holds no complete table of the star schema"
        )
    return published


def is_published(
    spark: SparkSession, star_dir: str, database: str | None = None
) -> bool:
    """Check whether all tables and views exist in the catalog and the fact table points to ``star_dir``."""
    qualified_names = get_qualified_names(spark, database)
    if not all(map(spark.catalog.tableExists, qualified_names.values())):
        return False
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {qualified_names['fact_orders']}").collect()
    )
    return properties.get(_SOURCE_PROPERTY) == files.qualify_path(
        spark, f"{star_dir}/fact_orders"
    )


def load(star: StoredStar, database: str | None = None) -> DataFrame:
    """Publish a stored star schema, then verify it by querying the row count of each table and view."""
    qualified_names = get_qualified_names(star.spark, database)
    counts_df = union_by_name(
        star.spark.table(qualified_names[name]).selectExpr(
            f"'{name}' AS object_name",
            f"'{kind}' AS object_kind",
            "count(*) AS row_count",
        )
        for name, kind in publish(star.spark, star.folder, database).items()
    )
    return materialize(
        counts_df.repartition(1).sortWithinPartitions("object_name"), "load-counts"
    )


def run_catalog_load_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish six tables and eight views to the catalog and return their row counts.

    If ``data_dir`` contains raw extracts rather than a stored star schema, the tables are first built
    in ``output_dir``, which defaults to a directory under the database location.
    """
    star = open_star(spark, data_dir)
    if not isinstance(star, StoredStar):
        star = store_star(
            star,
            output_dir or get_persistent_dir(spark, database, "star"),
            PUBLISHED_TABLES,
        )
    return load(star, database)
