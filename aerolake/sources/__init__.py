"""Inputs: landed tables and raw API responses, and the paged-API fetcher."""
