"""Production line flow and scale anomaly detection."""
