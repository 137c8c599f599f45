"""Product master data on Spark: golden records and warehouse copies from daily extracts."""

__version__ = "0.2.0"
