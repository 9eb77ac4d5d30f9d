"""Query plan helpers shared across operators: row numbering, top-N, size-aware joins and checkpoints."""
