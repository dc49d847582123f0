"""Data quality audits for raw responses and stored matches."""
