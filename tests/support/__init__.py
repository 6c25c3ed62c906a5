"""Helpers for building input tables and comparing results."""
