"""Fitting, comparing, tuning and packaging churn classifiers with MLlib."""
