"""Trip analytics for street-hail and ride-hail trip records on Spark."""

__version__ = "0.1.0"
