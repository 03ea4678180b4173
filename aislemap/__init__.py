"""Predict product categories for e-commerce search queries with Apache Spark."""

__version__ = "0.1.0"
