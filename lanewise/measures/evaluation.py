"""Evaluate measures with arbitrary filters and grouping."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.errors import UnknownNameError
from lanewise.measures.context import Context, Scope
from lanewise.measures.definitions import (
    BASE_MEASURES,
    MEASURES,
    Measure,
    RankedMeasure,
    ScopedMeasure,
    Simple,
)
from lanewise.measures.fields import (
    DIMENSION_ROLES,
    Filters,
    filtered_field,
    passes,
    get_source_columns,
    with_fields,
)
from lanewise.measures.selection import FilteredStar
from lanewise.operators.combine import (
    attach_scalar_columns,
    join_null_safe,
    join_skewed_lookup,
    union_by_name,
)
from lanewise.operators.totals import roll_up_totals, aggregate_totals
from lanewise.plans.star import Star, open_star
from lanewise.sources.scratch import materialize

Measures = Iterable[str] | Mapping[str, Measure]

# Defaults for the ad hoc report, used when no measures, grouping or filters are given.
DEFAULT_MEASURES = (
    "total_orders",
    "total_items_shipped",
    "revenue_text",
    "revenue_share_pct",
    "shipping_cost_ratio_pct",
    "late_rate_pct",
    "late_rate_status",
    "carrier_late_rate_vs_avg",
    "carrier_rank_by_late_rate",
    "revenue_yoy_growth_pct",
    "orders_ytd",
)
DEFAULT_GROUP_BY = ("year_month", "carrier_id", "carrier_name")
DEFAULT_FILTERS = {"year": 2024, "customer_segment": ("B2B", "Enterprise")}


def resolve_measures(measures: Measures) -> Mapping[str, Measure]:
    """Look up measures by name. A mapping of column names to measures is returned unchanged."""
    if isinstance(measures, Mapping):
        return measures
    try:
        return {name: MEASURES[name] for name in measures}
    except KeyError as error:
        raise UnknownNameError("measure", error.args[0], MEASURES) from None


def _get_required_fields(
    measures: Collection[Measure], by: Iterable[str], filter_names: Iterable[str]
) -> list[str]:
    measure_fields = [field for measure in measures for field in measure.needs]
    return list(
        dict.fromkeys([*by, *map(filtered_field, filter_names), *measure_fields])
    )


def aggregate_base_totals(
    star: Star,
    measures: Collection[Measure],
    by: Iterable[str],
    filter_names: Iterable[str],
) -> DataFrame:
    """Aggregate orders to the grain required by the grouping and filters, including all measure inputs."""
    fields = _get_required_fields(measures, by, filter_names)
    keys = get_source_columns(fields)
    orders_df = star.orders(
        costs=any(measure.base.costs for measure in measures),
        lines=any(measure.base.lines for measure in measures)
        or "main_product_id" in keys,
    )
    return with_fields(aggregate_totals(orders_df, *keys), star, fields)


def build_measure_columns(measures: Mapping[str, Simple]) -> list[Column]:
    return [measure.formula().alias(name) for name, measure in measures.items()]


def evaluate_measures(
    star: Star,
    measures: Measures,
    by: Sequence[str] = (),
    filters: Filters | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return one row of measures per group with matching orders, or a single row if ``by`` is empty.

    Filters, including those on dimension fields, apply to every measure unless its scope overrides them.
    If ``every`` names a dimension and the report is grouped by its key and fields, members without
    orders are included too.
    """
    measures, filters = resolve_measures(measures), filters or {}
    context = Context(
        star,
        aggregate_base_totals(star, measures.values(), by, filters),
        tuple(by),
        filters,
    )
    # Temporary aliases prevent name collisions between measures and the totals joined in later.
    aliased_measures = {
        f"_measure_{index}": measure for index, measure in enumerate(measures.values())
    }
    comparisons = {
        alias: measure
        for alias, measure in aliased_measures.items()
        if not isinstance(measure, Simple)
    }
    if comparisons:
        context = _pre_aggregate_context(
            context,
            measures.values(),
            [measure.scope for measure in comparisons.values()],
        )

    totals_df = (
        _add_members_without_orders(context.totals(), star, every, filters)
        if every
        else context.totals()
    )
    report_df = totals_df.select(
        *by,
        *build_measure_columns(
            {alias: measure.base for alias, measure in aliased_measures.items()}
        ),
    )
    for alias, measure in comparisons.items():
        comparison_df = (
            _apply_scoped_measure
            if isinstance(measure, ScopedMeasure)
            else _apply_rank_measure
        )(report_df, alias, measure, context)
        report_df = comparison_df.select(*by, *aliased_measures)
    return report_df.toDF(*by, *measures)


def evaluate_views(
    star: Star, measures: Measures, views: Mapping[str, Filters]
) -> DataFrame:
    """Return one row of simple measures per ``saved_view`` (a named filter set), scanning the orders once."""
    measures = resolve_measures(measures)
    filter_names = [name for filters in views.values() for name in filters]
    cells_df = materialize(
        aggregate_base_totals(star, measures.values(), (), filter_names), "cells"
    )
    totals_df = union_by_name(
        Context(star, cells_df, (), filters)
        .totals()
        .withColumn("saved_view", F.lit(view))
        for view, filters in views.items()
    )
    return totals_df.select("saved_view", *build_measure_columns(measures))


def _pre_aggregate_context(
    context: Context, measures: Collection[Measure], scopes: Iterable[Scope]
) -> Context:
    """Apply the filters shared by all scopes, then materialize the cells at the coarsest usable grain."""
    shared_filters = context.without(
        [field for scope in scopes for field in scope.lifts]
    ).filters
    deferred_filters = {
        name: value
        for name, value in context.filters.items()
        if name not in shared_filters
    }
    cells_df = roll_up_totals(
        context.cells.where(passes(shared_filters)),
        *_get_required_fields(measures, context.by, deferred_filters),
    )
    return replace(
        context, cells=materialize(cells_df, "cells"), filters=deferred_filters
    )


def _add_members_without_orders(
    totals_df: DataFrame, star: Star, dimension: str, filters: Filters
) -> DataFrame:
    role = DIMENSION_ROLES[dimension]
    members_df = with_fields(
        star.dimension(dimension).select(role.key).dropna(), star, role.fields
    )
    filtered_members_df = members_df.where(
        passes({name: value for name, value in filters.items() if name in role.fields})
    )
    return union_by_name(
        [
            totals_df,
            filtered_members_df.join(totals_df.select(role.key), role.key, "anti"),
        ]
    )


def _left_join_or_attach(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        join_null_safe(rows, right_df, keys, "left")
        if keys
        else attach_scalar_columns(rows, right_df)
    )


def _apply_scoped_measure(
    rows: DataFrame, name: str, measure: ScopedMeasure, context: Context
) -> DataFrame:
    """Replace the base value in column ``name`` with its scoped value, or with a comparison of the two."""
    scoped_context = measure.scope.apply(context)
    scoped_value = measure.base.formula()
    value = (
        measure.compare(F.col(name), scoped_value) if measure.compare else scoped_value
    )
    return _left_join_or_attach(
        rows, scoped_context.totals(), scoped_context.by
    ).withColumn(name, value)


def _apply_rank_measure(
    rows: DataFrame, name: str, measure: RankedMeasure, context: Context
) -> DataFrame:
    """Replace the base value in column ``name`` with its rank. The dimension's size bounds each collected array."""
    key = DIMENSION_ROLES[measure.dimension].key
    members_df = context.star.dimension(measure.dimension).select(key).dropna()
    scoped_context = measure.scope.apply(context)
    peer_values_df = (
        replace(scoped_context, by=(*scoped_context.by, key))
        .totals()
        .join(members_df, key, "semi")
        .groupBy(*scoped_context.by)
        .agg(F.collect_list(measure.base.formula()).alias("_ladder"))
    )
    peer_values = F.coalesce("_ladder", F.array())
    all_values = F.when(
        F.size(peer_values) < F.col("_members"),
        F.concat(peer_values, F.array(F.lit(0))),
    ).otherwise(peer_values)
    higher_ranked = F.filter(
        F.array_distinct(all_values),
        lambda peer: measure.ranks_before(peer, F.col(name)),
    )
    with_peers_df = _left_join_or_attach(
        rows, peer_values_df, scoped_context.by
    ).withColumn("_members", members_df.groupBy().count().scalar())
    if key not in context.by:
        return with_peers_df.withColumn(name, F.size(higher_ranked) + 1)
    with_member_flag_df = join_skewed_lookup(
        with_peers_df, members_df.withColumn("_known", F.lit(True)), key
    )
    return with_member_flag_df.withColumn(
        name, F.when(F.col("_known"), F.size(higher_ranked) + 1)
    )


def evaluate_measures_ad_hoc(
    spark: SparkSession,
    data_dir: str,
    measures: Measures | None = None,
    by: Sequence[str] | None = None,
    filters: Filters | None = None,
    date_role: str = "ordered",
) -> DataFrame:
    """Build an ad hoc report. ``date_role`` selects the order, due or delivery date.

    With no measures, grouping or filters, it reports 2024 business customer orders by month and carrier.
    Otherwise, omitted arguments default to the base measures, no grouping and no filters.
    """
    if measures is None and by is None and filters is None:
        measures = DEFAULT_MEASURES
        by = DEFAULT_GROUP_BY
        filters = DEFAULT_FILTERS
    star = FilteredStar(open_star(spark, data_dir), date_role=date_role)
    report_df = evaluate_measures(star, measures or BASE_MEASURES, by or (), filters)
    return report_df.orderBy(*by) if by else report_df


def measures_by_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base measures by customer segment and industry. Unknown customers form a null group."""
    return evaluate_measures(
        open_star(spark, data_dir), BASE_MEASURES, by=["customer_segment", "industry"]
    )
