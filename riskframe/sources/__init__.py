"""Readers and writers for the tables, logs and documents shared between jobs."""
