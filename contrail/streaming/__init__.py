"""Incremental jobs that process landed files as they arrive, with durable progress."""
