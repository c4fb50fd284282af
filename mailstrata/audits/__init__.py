"""Data quality checks on ingested data: types, duplicates, data loss, gaps and extraction health."""
