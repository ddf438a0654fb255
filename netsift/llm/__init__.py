"""Preparing text corpora for language models: classifiers, near duplicates,
decontamination, tokenised output, packing and scoring as Spark jobs."""
