"""Spark pipelines from job-board pages to clean tables, category stores and labour-market reports."""

__version__ = "0.1.0"
