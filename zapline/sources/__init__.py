"""Readers with declared schemas, and the text report sink."""
