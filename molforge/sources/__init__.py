"""Readers and writers: source tables, training sets, JSON release files, CSV exports."""
