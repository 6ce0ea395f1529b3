"""Readers, loaders and sinks: typed sales table, feeds, CSV and JDBC."""
