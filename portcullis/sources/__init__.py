"""Readers and writers: input tables, delivered log files, stored tables and CSV results."""
