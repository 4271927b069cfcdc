"""Classifier training, scoring and explainability."""
