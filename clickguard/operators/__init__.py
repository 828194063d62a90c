"""Transforms of the service, each a ``DataFrame -> DataFrame`` for tables and streams."""
