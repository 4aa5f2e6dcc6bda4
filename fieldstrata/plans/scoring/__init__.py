"""Assigning respondents to segments."""
