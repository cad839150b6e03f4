"""Preparing text collections for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame, with its own
parameters. ``jobs`` applies them to the ``documents`` table of a data folder. Work that
Spark's expressions can't state runs in Arrow batches on the executors; rows are always
dealt out by Spark.

  exact_dedup     equal texts, found by length, then prefix hash, then full hash
  simhash         near copies by SimHash fingerprints
  line_dedup      lines whose word sets nearly equal those of an earlier line
  substrings      byte strings that an earlier document holds, by suffix sorting
  passages        passages of many words that occur more than once, by recompression
  periodic_runs   stretches of words that repeat what stood just before
  conversations   the trie of conversations that begin alike
  language        language of a text by rank-order n-gram profiles
  quality         expected grade of a text by ordinal regression
  decontaminate   passages of a benchmark, by latent semantic search
  licenses        license notices, by MinHash bands over text windows
  token_files     token ids in byte planes, compressed and indexed
  packing         training sequences of a fixed length, by vector best fit
"""
