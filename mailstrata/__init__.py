"""Load email-marketing JSON exports into typed, relational Spark tables and keep them up to date."""

__version__ = "0.1.0"
