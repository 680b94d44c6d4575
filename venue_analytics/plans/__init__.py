"""Jobs: each reads the input tables from a data folder and returns its result.

Every job has the signature ``job(spark, data_dir) -> DataFrame`` and is a
thin composition of operators; the work itself is in ``operators``.
"""
