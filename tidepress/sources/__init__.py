"""Readers and writers for input tables, landing files, persisted tables and CSV exports."""
