"""Batch jobs, organized by domain.

In each domain, the job modules take DataFrames, datasets and paths. ``queries`` runs each job end to
end on a folder of raw tables, and ``sql`` holds the equivalent DuckDB reference queries for the tests.
"""
