"""Structured Streaming versions of the registry and ledger jobs."""
