"""Cleaning, profiling and quality scoring of tables on Apache Spark.

The package turns the work of a table-quality tool (load an upload, clean
it, parse its dates, check it against rules, score it from 0 to 100,
summarize it for a dashboard, export it) into Spark DataFrame jobs that
scale with the data.  Every operator takes and returns DataFrames; only
small aggregate rows ever reach the Spark driver.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming", "jobs"]
