"""Readers and writers: landed tables, batch files, the layer store, audit tables."""
