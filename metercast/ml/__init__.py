"""Data splitting, preprocessing and training for per-meter and fleet-wide models."""
