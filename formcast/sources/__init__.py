"""Inputs and outputs: declared schemas of the landed tables, decoding of the
stats and odds feeds, and the table sinks (overwrite, append, season backfill,
versioned and keyed publishing)."""
