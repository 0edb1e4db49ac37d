"""Readers for the portal catalogue, record-search pages and downloaded files."""
