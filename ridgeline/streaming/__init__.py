"""Structured Streaming versions of the step-log, CSV-ingest and scoring jobs.

Each ``start_*`` function takes a streaming DataFrame from any source (files,
Kafka, ...), starts a query writing to a sink folder with its own checkpoint
folder, and returns the ``StreamingQuery``. Each ``read_*`` function reads the
sink back as a batch DataFrame holding the current result. Restarting a query
from its checkpoint folder neither loses nor repeats rows: file sinks commit
through the query's log, and ``foreachBatch`` writers overwrite the folder of
their batch id, so a replayed batch replaces its own output.
"""
