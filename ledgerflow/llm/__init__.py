"""Training-data preparation: filtering, deduplication, mixing, packing, scoring and search over text corpora."""
