"""Model training on survey data: tree fitting and revision, surrogate splits, classification and clustering."""
