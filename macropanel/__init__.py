"""Analytics for entity-by-period panels, such as yearly economic indicators by country, on Spark."""

__version__ = "0.1.0"
