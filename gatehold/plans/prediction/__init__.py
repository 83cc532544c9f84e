"""Models that explain flight delays and predict them for a held-out year."""
