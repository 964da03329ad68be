"""Readers and writers: input tables, delivered files, the layered mart store, JDBC."""
