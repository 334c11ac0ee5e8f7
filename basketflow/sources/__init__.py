"""Readers for the landed topic tables, the catalog feed, and record sinks."""
