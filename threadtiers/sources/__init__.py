"""Readers and writers: input tables, text dumps, output tables and the text report."""
