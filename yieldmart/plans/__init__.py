"""Batch jobs that load and maintain the warehouse, from staging to the data marts."""
