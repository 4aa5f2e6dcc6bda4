"""Inspecting stored model files and their decision trees."""
