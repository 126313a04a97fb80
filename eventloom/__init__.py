"""eventloom: a PySpark engine for CloudEvents telemetry.

It loads bus records from applications, an LLM gateway and an MCP tool proxy
into four tables (activity events, response metrics, tool calls and hourly
tool snapshots), merges the two observers' reports of one tool call into one
row, and computes usage, cost, drift and data-quality reports over them.

Every operator is a ``DataFrame -> DataFrame`` function, so the same code runs
over a static table (backfill, replay, tests) and inside Structured Streaming
micro-batches.
"""

__version__ = "0.1.0"
