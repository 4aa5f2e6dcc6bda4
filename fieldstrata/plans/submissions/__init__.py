"""Cleaning and auditing the raw change log."""
