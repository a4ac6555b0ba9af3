"""Demand and customer models. Fitted models are persisted and evaluated against a naive baseline."""
