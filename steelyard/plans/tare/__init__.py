"""Tare readings and the tare dashboard."""
