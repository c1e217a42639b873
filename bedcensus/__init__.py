"""Spark pipelines that ingest hospital capacity and quality feeds, maintain the warehouse and publish reports."""

__version__ = "0.1.0"
