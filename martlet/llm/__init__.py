"""Training-data operators: filtering, deduplicating, mixing, formatting and packing text at scale."""
