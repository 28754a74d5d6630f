"""Measurement agreement between scales."""
