"""Readers: trip tables and lookups, the harmonized street-hail table, canonical trip facts, drifting monthly files and JSON lines."""
