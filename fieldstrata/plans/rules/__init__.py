"""Applying questionnaire rules to survey data."""
