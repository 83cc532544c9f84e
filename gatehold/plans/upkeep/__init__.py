"""Flight table maintenance: deduplication, corrections, re-issued months and airport attributes."""
