"""Spark jobs that load annual country indicators from a paginated API into a star schema."""

__version__ = "0.1.0"
