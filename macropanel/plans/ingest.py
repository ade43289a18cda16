"""Transform indicator feed records into the wide panel.

A *record* has an ``indicator_code``, a country, a raw ``obs_date`` and a numeric ``value``, whether it
comes from a landed response or from the observation feed.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.config import (
    COUNTRY_KEY,
    MEASURES,
    PANEL_COLUMNS,
    PANEL_KEYS,
    STUDY_YEARS,
    YearRange,
)
from macropanel.functions.labels import first_match
from macropanel.functions.parsing import parse_year, parse_finite_number
from macropanel.operators.groups import LargeGroups
from macropanel.operators.joins import flag_members
from macropanel.operators.outliers import approximate_quartiles
from macropanel.operators.reshape import (
    average_duplicates,
    filter_complete_cases,
    pivot_indicators,
    union_batches,
)
from macropanel.operators.skew import Rows, join_lookup, merged, split_by_group_size
from macropanel.sizes import coalesce_for_sketching, task_count

OUTCOME_KEPT = "kept"
CLEAN_COLUMNS = (
    "record_id",
    "fetched_at",
    "country_code",
    "country_name",
    "year",
    "indicator",
    "value",
)


def parse_observations(batches: Iterable[DataFrame]) -> DataFrame:
    """Union observation feed batches and parse the ``obs_value`` string into a numeric ``value``."""
    return union_batches(batches).withColumn("value", parse_finite_number("obs_value"))


def filter_indicators(
    records: DataFrame, catalog: DataFrame, years: YearRange = STUDY_YEARS
) -> DataFrame:
    """Filter to non-null values of catalogued indicators within ``years``, adding ``year`` and ``indicator``."""
    start_year, end_year = years
    # Comparing strings avoids parsing and lets the predicate be pushed down to the Parquet scan.
    in_range = records.filter(
        F.col("obs_date").isin(
            [f"{year:04d}" for year in range(start_year, end_year + 1)]
        )
    )
    # The explode blocks predicate pushdown; otherwise Spark would repeat the value parsing in the filter below.
    typed = in_range.withColumns(
        {
            "year": F.col("obs_date").try_cast("int"),
            "value": F.explode(F.array("value")),
        }
    )
    valid = typed.filter(F.col("value").isNotNull())
    # Safe to broadcast: the catalog has one row per measure column of the panel.
    indicator_names = F.broadcast(
        catalog.select("indicator_code", F.col("indicator_name").alias("indicator"))
    )
    return valid.join(indicator_names, "indicator_code")


def filter_countries(rows: Rows, countries: DataFrame) -> Rows:
    """Filter to rows whose country code has an exact match in ``countries``."""
    return join_lookup(rows, countries.select(*COUNTRY_KEY), COUNTRY_KEY, "left_semi")


def clean_observations(
    batches: Iterable[DataFrame],
    catalog: DataFrame,
    countries: DataFrame,
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """Return typed, long-format observations for the configured indicators, countries and years.

    Duplicates and revisions are retained.
    """
    filtered = filter_countries(union_batches(batches), countries)
    return filter_indicators(parse_observations([filtered]), catalog, years).select(
        *CLEAN_COLUMNS
    )


def count_record_outcomes(
    records: DataFrame,
    catalog: DataFrame,
    countries: DataFrame,
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """Count records by outcome: either kept or the first matching drop reason."""
    year = F.col("year")
    invalid_reason = first_match(
        [
            (year.isNull(), "date_not_a_year"),
            (F.col("value").isNull(), "missing_value"),
            (~year.between(*years), "year_out_of_range"),
        ]
    )
    with_year = records.withColumn("year", parse_year("obs_date"))
    counts = with_year.groupBy(
        "indicator_code", "country_code", invalid_reason.alias("flaw")
    ).count()
    counts = flag_members(counts, catalog.select("indicator_code"), "catalogued")
    counts = flag_members(counts, countries.select("country_code"), "listed")
    lookup_outcome = first_match(
        [
            (~F.col("catalogued"), "unknown_indicator"),
            (~F.col("listed"), "unlisted_country"),
        ],
        OUTCOME_KEPT,
    )
    return counts.groupBy(F.coalesce("flaw", lookup_outcome).alias("outcome")).agg(
        F.sum("count").alias("records")
    )


def filter_panel_records(
    records: DataFrame, catalog: DataFrame, years: YearRange = STUDY_YEARS
) -> DataFrame:
    """Apply ``filter_indicators`` to records that have the country code and name required by the panel."""
    return filter_indicators(
        filter_complete_cases(records, ["country_code", "country_name"]), catalog, years
    )


def mean_figures(figures: DataFrame) -> DataFrame:
    """Average values per country code, name, year and indicator. Different spellings of a name are not merged."""
    return average_duplicates(figures, PANEL_KEYS)


def panel_rows(means: DataFrame) -> DataFrame:
    """Pivot the output of ``mean_figures`` to wide format."""
    return pivot_indicators(means, PANEL_KEYS, MEASURES)


def build_wide_panel(
    records: DataFrame,
    catalog: DataFrame,
    countries: DataFrame,
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """Build the wide panel for the configured indicators, countries and years.

    Most observations occur only once or twice, so a single shuffle by country code, reused by the join and both
    aggregations, moves less data than partial aggregation would. Skewed countries are pre-aggregated before
    they are shuffled.
    """
    split_records = split_by_group_size(records, COUNTRY_KEY).transform(
        lambda df: filter_panel_records(df, catalog, years)
    )
    repartitioned = split_records.transform(
        lambda df: df.repartition(task_count(df), *COUNTRY_KEY), for_large=lambda df: df
    )
    return merged(
        filter_countries(repartitioned, countries)
        .transform(mean_figures)
        .transform(panel_rows)
    )


def profile_feed(observations: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Compute count, range, and approximate quartiles and distinct countries per indicator and year in one pass."""
    quartiles = approximate_quartiles("value", rank_error)
    return LargeGroups(["indicator", "year"]).totals(
        coalesce_for_sketching(observations),
        n=F.count("*"),
        min_value=F.min("value"),
        **quartiles,
        max_value=F.max("value"),
        approx_countries=F.hll_sketch_estimate(F.hll_sketch_agg("country_code")),
    )


def pivot_latest_values(figures: DataFrame, countries: DataFrame) -> DataFrame:
    """Pivot to one row per listed country and year, with each measure's latest fetched value rounded to 2 decimals."""

    def latest_record_sql(measure: str) -> str:
        return f"max(struct(fetched_at, record_id, value)) FILTER (WHERE indicator = '{measure}')"

    latest_value_aggs = [
        F.bround(F.expr(latest_record_sql(measure))["value"], 2).alias(measure)
        for measure in MEASURES
    ]
    country_names = countries.select("country_code", "country_name")
    return (
        figures.groupBy("country_code", "year")
        .agg(*latest_value_aggs)
        .join(country_names, "country_code")
    )


def apply_revisions(panel: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert the output of ``pivot_latest_values`` into the panel and label each row with its ``change_type``.

    All rows matching on country code and year take the new non-null values and keep their country name.
    Unmatched revisions are inserted. No rows are deleted.
    """
    join_keys = ["country_code", "year"]
    renames = {measure: f"new_{measure}" for measure in MEASURES}
    updated_values = {
        measure: F.coalesce(new_column, measure)
        for measure, new_column in renames.items()
    }
    is_unchanged = F.struct(*updated_values.values()) == F.struct(*MEASURES)
    existing = join_lookup(
        panel, revisions.drop("country_name").withColumnsRenamed(renames), join_keys
    ).withColumns(
        {
            **updated_values,
            "change_type": F.when(is_unchanged, "unchanged").otherwise("updated"),
        }
    )
    inserted = revisions.join(
        panel.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return existing.select(*PANEL_COLUMNS, "change_type").unionByName(
        inserted.withColumn("change_type", F.lit("inserted"))
    )
