"""Observation feed monitoring. All functions accept both streaming and batch DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.parsing import parse_year, parse_finite_number, utc_date

OBSERVATION_KEY = ("country_code", "indicator", "year")
REVISION_SCHEMA = (
    "country_code string, indicator string, year int, earliest_value double, latest_value double,"
    " latest_fetched_at timestamp, latest_record_id bigint, is_revised boolean"
)
FEED_HEALTH_KEY = ("fetch_day", "indicator_code")
FEED_HEALTH_SCHEMA = (
    "fetch_day date, indicator_code string, deliveries bigint, records bigint,"
    " null_values bigint, junk_values bigint, bad_dates bigint"
)
BREACH_SCHEMA = (
    "record_id bigint, fetched_at timestamp, country_code string, year int, indicator string, value double,"
    " side string, limit_value double"
)


def get_earliest_and_latest_values(observations: DataFrame) -> DataFrame:
    """Return the earliest and latest value per observation key, by fetch time and record ID, not arrival order."""
    record = F.struct("fetched_at", "record_id", "value")
    aggregated = observations.groupBy(*OBSERVATION_KEY).agg(
        F.min(record).alias("earliest"), F.max(record).alias("latest")
    )
    return aggregated.selectExpr(
        *OBSERVATION_KEY,
        "earliest.value AS earliest_value",
        "latest.value AS latest_value",
        "latest.fetched_at AS latest_fetched_at",
        "latest.record_id AS latest_record_id",
        "earliest.value != latest.value AS is_revised",
    )


def flag_quality_issues(observations: DataFrame) -> DataFrame:
    """Return each record's UTC fetch date and flags for null values, invalid values and invalid dates."""
    is_null = F.col("obs_value").isNull()
    return observations.select(
        *("record_id", "fetched_at", "indicator_code"),
        utc_date("fetched_at").alias("fetch_day"),
        is_null.alias("null_value"),
        (~is_null & parse_finite_number("obs_value").isNull()).alias("junk_value"),
        parse_year("obs_date").isNull().alias("bad_date"),
    )


def count_quality_issues(flagged: DataFrame) -> DataFrame:
    """Count records and each issue type from ``flag_quality_issues`` per day and indicator."""
    issue_counts = [
        F.count_if(issue).alias(f"{issue}s")
        for issue in ("null_value", "junk_value", "bad_date")
    ]
    return flagged.groupBy(*FEED_HEALTH_KEY).agg(
        F.count("*").alias("records"), *issue_counts
    )


def spec_breaches(observations: DataFrame, limits: DataFrame) -> DataFrame:
    """Return observations strictly outside their specification limits, with the side and the limit breached."""
    # Safe to broadcast: there is at most one row of limits per measure column.
    with_limits = observations.join(
        F.broadcast(limits.withColumnRenamed("indicator_name", "indicator")),
        "indicator",
    )
    return with_limits.filter("value NOT BETWEEN lsl AND usl").selectExpr(
        *("record_id", "fetched_at", "country_code", "year", "indicator", "value"),
        "IF(value < lsl, 'below', 'above') AS side",
        "IF(value < lsl, lsl, usl) AS limit_value",
    )
