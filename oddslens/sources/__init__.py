"""Readers and writers for input tables, stored responses, CSV exports and incremental tables."""
