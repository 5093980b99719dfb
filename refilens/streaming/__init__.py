"""Incremental jobs: market refresh and the outreach results feed."""
