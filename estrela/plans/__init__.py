"""Warehouse models (bronze, raw, silver, gold) and the reports built on them."""
