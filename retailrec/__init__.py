"""Retail analytics and product recommendations on Apache Spark."""

__version__ = "0.1.0"
