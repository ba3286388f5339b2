"""Lightweight statistical models that derive baselines and priorities from historical warehouse data."""
