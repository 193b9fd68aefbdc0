"""Structured Streaming versions of the batch jobs.

Each `start_*` function takes a stream and a store and returns the running query. If `every` is set, the query
triggers at that interval; otherwise it processes the available data and stops. The checkpoint is kept in the
store, so restarting a query on the same store resumes with exactly-once semantics.

Rows may arrive out of order. Results are emitted immediately and updated as late rows arrive, so the latest
windows are always visible. Late rows are always accepted unless a job is given a `lateness` threshold.
"""
