"""The daily job: its stages, their execution order, and the run records that make it idempotent."""
