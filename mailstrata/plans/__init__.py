"""Batch jobs that write data: extraction, publishing, raw loads, silver builds and refreshes."""
