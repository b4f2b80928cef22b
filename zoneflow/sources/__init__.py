"""Readers: input tables, landed documents, CSV zones, archives and staged files."""
