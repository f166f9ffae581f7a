"""Streaming versions of the intake, catalog and monitoring jobs."""
