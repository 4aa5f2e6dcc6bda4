"""Syncing submissions to target tables."""
