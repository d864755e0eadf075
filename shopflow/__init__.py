"""shopflow: Spark jobs for online-retail ingest data.

Four entities (customer, product, transactions, click_stream) arrive as typed
feeds, topic messages, landed per-topic CSV lines and raw source CSV files.
The package cleans and validates them, keeps last-write-wins keyed tables,
profiles and resizes datasets, and computes the dashboard reports, all as
DataFrame and Structured Streaming plans.
"""

__all__ = ["entities", "session"]
