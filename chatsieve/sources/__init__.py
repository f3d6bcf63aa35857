"""Readers and writers for tables, CSV exports, reports and the shared scratch folder."""
