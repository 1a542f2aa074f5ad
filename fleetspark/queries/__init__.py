"""Entry points for every job and report on an extract: ``query(spark, data_dir) -> DataFrame``.

The extract is read-only. A job that writes gets a new store in the session's shared folder, seeded
with copies of the tables it modifies, and the query returns the job's output from that store.
Default dates are defined in ``common``. The ``sql`` folder holds equivalent DuckDB queries for the
results that can be reproduced exactly.
"""
