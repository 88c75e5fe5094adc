"""Predefined jobs and reports, each a function taking a Spark session and an input folder.

Jobs that write tables accept an ``output_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. Where a result can be expressed in SQL, the matching ``*_sql`` module
holds a DuckDB reference query, and the tests compare the two.
"""
