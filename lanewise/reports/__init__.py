"""Business reports on delivery performance.

Each report consists of a DataFrame transformation and a ``(spark, data_dir)`` entry point
that runs it on a directory of raw extracts or on a stored star schema.
"""
