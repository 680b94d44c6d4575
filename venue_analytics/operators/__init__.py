"""DataFrame -> DataFrame operators built from Spark's native expressions."""
