"""Every job as a function of a session and a folder of input tables (see :mod:`starmatch.sources.tables`).

A query that stores something also takes ``output``. Without it, the output goes to the application's scratch
folder and lasts as long as the application does.

Beside each module lies a ``*_sql`` module, which states the exact results in DuckDB's SQL, as plainly as possible
and with no regard for scale. The tests hold the queries to those statements.
"""
