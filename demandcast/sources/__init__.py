"""Readers and writers: tables, spreadsheets, CSV reports and published outputs."""
