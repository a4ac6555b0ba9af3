"""Analyst-facing catalog tables and their maintenance."""
