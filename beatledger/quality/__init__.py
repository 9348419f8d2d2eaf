"""Data quality checks for landed data, loaded data and source record revisions."""
