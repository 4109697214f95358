"""Readers and writers: input tables, review CSV files, scratch tables and published stores."""
