"""Model training and revision."""
