"""Questionnaire configuration and generation."""
