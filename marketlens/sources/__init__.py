"""Readers of raw inputs (tables, text uploads, lists, provider snapshots) and sinks."""
