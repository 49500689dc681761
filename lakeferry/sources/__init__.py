"""Readers and writers: connectors, CSV, JDBC, object stores, versioned tables and the catalog."""
