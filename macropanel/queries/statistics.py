"""Queries for distributions, correlation and regression, control charts and process capability."""

from pyspark.sql import DataFrame, SparkSession

from macropanel.plans import distributions, process_control, relationships
from macropanel.sources.tables import Tables


def indicator_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins for each indicator."""
    return distributions.indicator_histogram(Tables(spark, data_dir).panel)


def indicator_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate for each indicator over the whole panel."""
    return distributions.indicator_density(Tables(spark, data_dir).panel)


def country_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate per country and indicator, for violin plots."""
    return distributions.country_density(Tables(spark, data_dir).panel)


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each indicator for normality on a random sample of at most 5,000 values."""
    return distributions.normality_test(Tables(spark, data_dir).panel)


def country_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each country's series for normality, which the process capability metrics assume."""
    return distributions.country_normality(Tables(spark, data_dir).panel)


def qq_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points and the fitted line for each indicator."""
    return distributions.qq_fit(Tables(spark, data_dir).panel)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per country and indicator, ranking countries by median."""
    return distributions.box_stats(Tables(spark, data_dir).panel)


def coefficient_of_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coefficient of variation of three indicators for each country."""
    return distributions.coefficient_of_variation(Tables(spark, data_dir).panel)


def iqr_sigma_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value with outlier flags based on exact IQR fences and the three-sigma rule."""
    panel = Tables(spark, data_dir).panel
    return distributions.iqr_sigma_flags(panel, distributions.outlier_limits(panel))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all five measures, for a heatmap."""
    return relationships.correlation_matrix(Tables(spark, data_dir).panel)


def log_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's correlation matrix of four measures, with both GDP measures log-transformed."""
    return relationships.log_correlation_matrix(Tables(spark, data_dir).panel)


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise joint densities of three indicators per country, for a pair plot."""
    return relationships.pair_density(Tables(spark, data_dir).panel)


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress unemployment and inflation on GDP per capita over the whole panel."""
    return relationships.linear_fit(Tables(spark, data_dir).panel)


def regression_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both regression lines with a 95% confidence band for the mean."""
    return relationships.regression_band(Tables(spark, data_dir).panel)


def country_linear_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress unemployment and inflation on GDP per capita separately for each country."""
    return relationships.country_linear_fits(Tables(spark, data_dir).panel)


def yearly_mean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly global means of three indicators, used as input to the control charts."""
    return process_control.yearly_mean_series(Tables(spark, data_dir).panel)


def imr_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute individuals and moving range (I-MR) charts of the yearly global means."""
    return process_control.imr_chart(yearly_mean_series(spark, data_dir))


def nelson_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply Nelson rules 1-3 (outliers, one-sided runs and trends) to the yearly global means."""
    return process_control.nelson_rules(yearly_mean_series(spark, data_dir))


def ewma_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an EWMA chart to detect small, sustained shifts in the yearly global means."""
    return process_control.ewma_chart(yearly_mean_series(spark, data_dir))


def control_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-country one- and three-sigma bands along with the global three-sigma band."""
    return process_control.control_bands(Tables(spark, data_dir).panel)


def country_control_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the signals from all control charts per country and indicator."""
    return process_control.country_control_signals(Tables(spark, data_dir).panel)


def trimmed_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-sigma control limits after trimming outliers."""
    return process_control.trimmed_control_limits(Tables(spark, data_dir).panel)


def long_series_nelson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute I-MR and Nelson rule flags for event series too large for a single machine."""
    return process_control.long_series_nelson(Tables(spark, data_dir).read("events"))


def long_series_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an EWMA chart for event series too large for a single machine."""
    return process_control.long_series_ewma(Tables(spark, data_dir).read("events"))


def capability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a normal curve to each indicator and label the regions outside the specification limits."""
    tables = Tables(spark, data_dir)
    return process_control.capability_curve(tables.panel, tables.spec_limits)


def sigma_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sigma level per country and indicator against the specification limits."""
    tables = Tables(spark, data_dir)
    return process_control.sigma_scorecard(tables.panel, tables.spec_limits)
