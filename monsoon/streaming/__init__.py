"""Incremental versions of the load and of the district-month and year-month reports."""
