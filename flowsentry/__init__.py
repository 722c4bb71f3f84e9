"""Network-flow cleaning, attack classification, anomaly detection and alert triage on Spark."""

__version__ = "0.1.0"
