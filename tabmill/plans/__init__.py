"""Built-in jobs for the credit, house and customer value tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. A job that also writes files takes
an optional ``output_dir``. A ``.sql`` file next to a job contains the equivalent DuckDB query.
"""
