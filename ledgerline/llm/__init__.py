"""Preparation of text corpora for language-model training.

Quality and toxicity scoring, near-duplicate and repeated-passage removal, benchmark decontamination, main-text
extraction from web pages, web archives, vector search, subword encoding and shard assignment.  Every operator
takes and returns DataFrames; the numeric work runs on Arrow batches inside Spark tasks.  Nothing else in the
library depends on this package.
"""
