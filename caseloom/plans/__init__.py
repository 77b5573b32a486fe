"""The programme's jobs, one package per workflow.

In each package, ``queries`` holds the entry points that take ``(spark, data_dir)``. The other modules hold the
DataFrame transformations, and ``sql`` provides reference queries in DuckDB SQL for the tests.
"""
