"""Readers and writers for tables, stage files, landed documents and run logs."""
