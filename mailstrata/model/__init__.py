"""The email-marketing data model: envelopes, silver tables, current campaigns and events."""
