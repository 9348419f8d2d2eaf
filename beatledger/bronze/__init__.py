"""Bronze layer: append-only tables of landed records, typed but not cleaned."""
