"""courselake: Spark jobs that turn landed academic-data feeds into relational tables.

The package reads raw responses of a grade-distribution service, a course catalog with
enrollment packages, a teacher-rating site and old SQL insert dumps, and builds grade
statistics, catalog tables, cleaned and linked teacher tables, reports and upkeep jobs.
Every operator is a function from DataFrames to a DataFrame; the ``plans`` package wires
them to stored tables.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming", "maintenance"]
