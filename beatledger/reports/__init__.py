"""Reports on silver crimes and searches: trends, places, outcomes and associations between the two datasets."""
