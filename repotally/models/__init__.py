"""Statistical models for training and scoring on repository data."""
