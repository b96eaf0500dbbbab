"""Streaming jobs: enrichment of payment rows as they arrive."""

from furrow.streaming.enrich_stream import (
    IncrementalEnricher,
    answers_lookup,
    read_enriched,
    read_lookup,
    start_incremental_enrich,
)

__all__ = ["IncrementalEnricher", "answers_lookup", "read_enriched", "read_lookup", "start_incremental_enrich"]
