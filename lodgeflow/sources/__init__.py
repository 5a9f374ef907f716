"""Readers and writers: input tables, CSV, JSON, atomic outputs and database connectors."""
