"""Credit-default analytics on Spark: data preparation, training, scoring and drift monitoring."""

__version__ = "0.1.0"
