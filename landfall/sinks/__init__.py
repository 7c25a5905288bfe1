"""Sinks: CSV reports, published report folders, keyed tables and message topics."""
