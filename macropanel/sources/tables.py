"""The input tables and their declared schemas."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from macropanel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PANEL_TABLE = "economic_indicators"
PANEL_SCHEMA = (
    "country_code string, country_name string, year int, gdp_current_usd double, gdp_per_capita_usd double,"
    " inflation_annual_pct double, unemployment_pct double, population_total double"
)
SCHEMAS = {
    PANEL_TABLE: PANEL_SCHEMA,
    "api_responses": (
        "response_id bigint, fetched_at timestamp, indicator_code string, status_code int, body string"
    ),
    "observations": (
        "record_id bigint, fetched_at timestamp, indicator_code string, country_code string,"
        " country_name string, obs_date string, obs_value string"
    ),
    "countries": "country_code string, long_code string, country_name string, world_region string",
    "indicator_catalog": "indicator_code string, indicator_name string",
    "spec_limits": "indicator_name string, lsl double, target_value double, usl double",
}


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables in a directory, each a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema if none is declared."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str, max_files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", max_files_per_batch
        )
        # The braces make the path a glob, which a streaming source accepts for a single file as well as a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    @property
    def panel(self) -> DataFrame:
        """The wide country-year panel. No constraints are enforced: keys may be null or duplicated.

        A panel published to this directory by a load or merge takes precedence over the input table.
        """
        warehouse = Warehouse(self.spark, self.folder)
        return (
            warehouse.read(PANEL_TABLE, PANEL_SCHEMA)
            if warehouse.has_table(PANEL_TABLE)
            else self.read(PANEL_TABLE)
        )

    @property
    def responses(self) -> DataFrame:
        """Raw responses from the indicator API, including failed requests."""
        return self.read("api_responses")

    @property
    def observations(self) -> DataFrame:
        """Flattened, uncleaned records from repeated polls."""
        return self.read("observations")

    @property
    def countries(self) -> DataFrame:
        """The configured countries, one row per code. This table grows with the data."""
        return self.read("countries")

    @property
    def catalog(self) -> DataFrame:
        """The configured indicators: one row per measure column of the panel."""
        return self.read("indicator_catalog")

    @property
    def spec_limits(self) -> DataFrame:
        """Specification limits: at most one row per measure column of the panel."""
        return self.read("spec_limits")


def read_with_fallback(
    primary: Callable[[], DataFrame], fallback: Callable[[], DataFrame] | None = None
) -> tuple[DataFrame, str]:
    """Read the primary source, switching to the fallback, if provided, when that fails.

    Returns the DataFrame and the source used, 'primary' or 'fallback'.
    """
    if fallback is None:
        return primary(), "primary"
    try:
        df = primary()
        df.first()
    except (PySparkException, Py4JJavaError) as error:
        log.warning("The primary source failed, so the fallback is used: %s", error)
        return fallback(), "fallback"
    return df, "primary"
