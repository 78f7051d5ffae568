"""Baseline, predictive and diagnostic models of the platform's behaviour."""
