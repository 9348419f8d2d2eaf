"""Geospatial analysis of crimes and searches. Rows without valid coordinates are excluded."""
