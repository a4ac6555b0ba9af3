"""Data quality checks that diagnose rejected rows and detect issues that validation misses."""
