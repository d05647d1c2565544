"""Road-safety statistics on Spark: clean monthly reports, build a rate panel and forecast it."""

__version__ = "0.1.0"
