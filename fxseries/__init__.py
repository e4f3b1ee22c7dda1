"""fxseries: collect and analyse daily currency quotes and other keyed time series with Spark."""

__version__ = "0.1.0"
