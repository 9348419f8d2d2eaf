"""A Spark lakehouse for street crime and stop-and-search records.

Responses from an open police data API are landed as JSON, loaded into append-only bronze tables,
cleaned and deduplicated into silver tables, and summarised in gold tables, reports, maps and models.
"""

__version__ = "0.1.0"
