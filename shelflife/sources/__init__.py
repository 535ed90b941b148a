"""Readers and writers for HTTP endpoints, daily partitions, catalog tables, sorted files and JDBC databases."""
