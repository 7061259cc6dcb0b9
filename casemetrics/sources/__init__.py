"""Readers for the export tables and raw export files."""
