"""Column expressions that use only Spark built-ins, with no Python UDFs."""
