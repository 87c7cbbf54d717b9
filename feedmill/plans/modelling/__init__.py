"""Model training and scoring jobs for the current delivery."""
