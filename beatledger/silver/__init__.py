"""Silver layer: flattened, cleaned tables with one row per crime, search, force and category."""
