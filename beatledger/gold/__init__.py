"""Gold layer: aggregate tables for dashboards, and the views derived from them."""
