"""Sinks for stored tables, CSV exports, quarantined rows and relational databases. All writes are atomic."""
