"""Readers for catalogs and logs, and writers for results."""
