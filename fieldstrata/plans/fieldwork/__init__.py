"""Scoring and monitoring field submissions."""
