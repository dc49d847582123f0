"""Rating and prediction models trained on the stored matches."""
