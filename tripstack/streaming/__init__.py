"""Structured Streaming versions of the loads: deliveries applied as they land."""
