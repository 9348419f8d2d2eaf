"""Pipeline entry points that a scheduler calls to process data across multiple layers."""
