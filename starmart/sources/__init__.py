"""Readers for external feeds and tables, and export writers for downstream systems."""
