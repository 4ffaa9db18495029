"""Operators that prepare text for training language models: labelling, cleaning, deduplication, search, packing, scoring."""
