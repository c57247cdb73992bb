"""Data quality and analytics on Spark for a movie catalogue, benchmark results and load tests."""

__version__ = "0.1.0"
