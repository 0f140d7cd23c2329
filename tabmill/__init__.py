"""Spark DataFrame pipelines that turn raw relational tables into scored predictions."""

__version__ = "0.1.0"
