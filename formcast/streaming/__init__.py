"""Structured Streaming upserts of landed game logs and odds payloads."""
