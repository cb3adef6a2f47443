"""Web-proxy log analytics on Spark.

Reads raw proxy access logs, leaves out the organisation's own traffic,
summarises visits, mean response size and mean request time per domain,
merges saved summaries with visit weights and renders ranked reports.
"""

__version__ = "0.1.0"
