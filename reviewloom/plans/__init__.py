"""Batch jobs that wire sources, operators and outputs together."""
