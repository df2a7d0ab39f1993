"""Composite jobs that write: incremental loads, full rebuilds and the serving mart."""
