"""Ingestion upstream of bronze: plan fetches, then land and log the API responses."""
