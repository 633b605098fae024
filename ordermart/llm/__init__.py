"""Training-data operators: cleaning, packing, scoring and splitting text corpora."""
