"""Monitoring for the daily runs: alerts, unfinished runs, retries, and missing or anomalous loads."""
