"""Models for arrest prediction, forecasting, street types and search-to-crime record linkage."""
