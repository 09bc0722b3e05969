"""The jobs, grouped by subject.

Every job takes a session and the folder of the input tables, and returns a DataFrame. A job that has results
to store also takes an output folder ``out``; without one it writes nothing but scratch data. A ``.sql`` file
beside a job states the same result in DuckDB's SQL, for the tests to compare with.
"""
