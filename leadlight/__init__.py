"""Customer propensity analytics on Spark: features, models, campaigns, scoring and test data."""

__version__ = "0.1.0"
