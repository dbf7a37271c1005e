"""Ready-made jobs.

Every job takes a session and the folder that holds the input tables, and returns a DataFrame.
Jobs that store tables take a ``target`` folder; without one they use a new scratch folder.

Beside each module, ``<module>_sql`` states the same results as plain SQL for DuckDB. That SQL
shares no logic with the jobs, and the tests hold the two against each other.
"""
