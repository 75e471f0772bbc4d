"""Reusable DataFrame transformations the reports are built from."""
