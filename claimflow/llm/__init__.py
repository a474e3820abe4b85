"""Text-corpus operators: filtering, deduplication, mixing and sharding of documents for model training."""
