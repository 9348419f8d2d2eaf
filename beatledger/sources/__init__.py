"""Data sources and sinks: extracts, the raw zone, stored tables, the catalog and scratch space."""
