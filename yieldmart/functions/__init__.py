"""Shared column expressions for parsing, formatting and calculations."""
