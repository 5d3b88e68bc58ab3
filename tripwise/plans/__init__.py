"""Analyses over trip facts: distances, time of day, zones, companies and fees, data quality, loading, networks, models and single steps."""
