"""Readers and writers for input tables, raw text files, stored tables and CSV reports."""
