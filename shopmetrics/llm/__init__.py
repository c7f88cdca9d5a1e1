"""Training-data operators: filtering, scoring, de-duplication, tokenising and packing of text tables."""
