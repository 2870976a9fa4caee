"""Readers and writers for tables with declared schemas, raw TSV files and versioned outputs."""
