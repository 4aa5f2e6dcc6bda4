"""Segment reports."""
