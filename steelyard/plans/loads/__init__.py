"""Scheduled jobs and history table maintenance."""
