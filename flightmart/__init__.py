"""An airline on-time performance warehouse on Apache Spark."""

__version__ = "0.1.0"
