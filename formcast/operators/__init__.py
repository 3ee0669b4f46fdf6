"""Reusable DataFrame building blocks: per-entity windows and per-key
selection as aggregates."""
