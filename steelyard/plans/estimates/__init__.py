"""Approximate metrics computed from data sketches."""
