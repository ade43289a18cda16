"""Queries over the raw indicator feed."""

from pyspark.sql import DataFrame, SparkSession

from macropanel.jobs.load import landed_records, report_outcomes
from macropanel.plans import ingest
from macropanel.sources import responses
from macropanel.sources.tables import Tables


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed JSON responses into one row per record. Failed and empty responses are skipped and reported."""
    return landed_records(Tables(spark, data_dir).responses)


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed responses that contained records and those skipped, by skip reason."""
    return responses.count_outcomes(
        responses.parse_bodies(Tables(spark, data_dir).responses)
    )


def observation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations retained and dropped during cleaning, by drop reason."""
    tables = Tables(spark, data_dir)
    return ingest.count_record_outcomes(
        ingest.parse_observations([tables.observations]),
        tables.catalog,
        tables.countries,
    )


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed observations for the configured indicators, countries and years, and report drop counts."""
    tables = Tables(spark, data_dir)
    report_outcomes(
        "Observations", dict(observation_outcomes(spark, data_dir).collect())
    )
    return ingest.clean_observations(
        [tables.observations], tables.catalog, tables.countries
    )


def pivot_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the observation feed into a wide panel, averaging values for duplicate keys."""
    tables = Tables(spark, data_dir)
    return ingest.build_wide_panel(
        ingest.parse_observations([tables.observations]),
        tables.catalog,
        tables.countries,
    )


def approx_yearly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned feed by indicator and year, approximating quartiles and country counts to reduce cost."""
    tables = Tables(spark, data_dir)
    return ingest.profile_feed(
        ingest.clean_observations(
            [tables.observations], tables.catalog, tables.countries
        )
    )
