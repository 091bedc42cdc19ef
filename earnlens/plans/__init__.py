"""Named queries: functions that take a session and a landing directory and return a DataFrame.

A query that exercises a job runs it against a new table in the shared directory and reads back the
result, so no query modifies its inputs.
"""
