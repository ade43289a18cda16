"""Column names of the wide panel and the default parameters of the study."""

GDP = "gdp_current_usd"
GDP_PER_CAPITA = "gdp_per_capita_usd"
INFLATION = "inflation_annual_pct"
UNEMPLOYMENT = "unemployment_pct"
POPULATION = "population_total"

COUNTRY_KEY = ("country_code",)
PANEL_KEYS = ("country_code", "country_name", "year")
MEASURES = (GDP, GDP_PER_CAPITA, INFLATION, UNEMPLOYMENT, POPULATION)
PANEL_COLUMNS = (*PANEL_KEYS, *MEASURES)

# Measures used for control charts and for distribution profiling.
CONTROL_CHART_MEASURES = (GDP_PER_CAPITA, INFLATION, UNEMPLOYMENT)
PROFILED_MEASURES = (*CONTROL_CHART_MEASURES, GDP)

# Start and end year, inclusive.
YearRange = tuple[int, int]
STUDY_YEARS: YearRange = (2000, 2023)

COHORT_REGION = "LATAM"
SPOTLIGHT_CODE = "CO"
SEED = 42
