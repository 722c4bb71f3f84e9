"""Classifiers and anomaly detectors: distributed training, scoring and explanation."""
