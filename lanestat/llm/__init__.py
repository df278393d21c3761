"""Training-data operators: deduplication, decontamination, extraction,
formatting, packing and scoring of text corpora as Spark jobs."""
