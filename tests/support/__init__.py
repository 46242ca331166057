"""Builders for made-up test data, and plain Python versions of what the jobs compute."""
