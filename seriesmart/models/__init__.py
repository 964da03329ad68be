"""Learned models over current values and the catalog, trained and applied with Spark MLlib."""
