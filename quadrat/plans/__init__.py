"""Predefined analyses over a directory of the standard tables.

Each analysis takes ``(spark, data_dir)``, runs a job or operator with fixed parameters and
returns the result. Any output is written to a new directory under ``spark.checkpoint.dir``.

Where the result can be expressed in plain SQL, a ``*_SQL`` constant next to the function holds a
DuckDB reference query, written for clarity rather than performance. The tests compare the two.
"""
