"""Sinks: catalog tables and external connectors."""
