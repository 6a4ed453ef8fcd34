"""Fitting, tuning and applying rating models."""
