"""Exploratory analysis of ratings and model error diagnostics."""
