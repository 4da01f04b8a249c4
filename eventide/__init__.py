"""eventide: event-stream and table operators on Spark SQL and Structured Streaming.

The library is a set of plain functions from DataFrames (and Columns) to DataFrames. Each job
in ``eventide.plans`` reads the click-stream tables and returns its result as a DataFrame, so
Catalyst plans the whole job and the caller decides where it goes (a table, a stream sink, a
``noop`` benchmark run).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "sinks"]
