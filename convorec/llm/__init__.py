"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; `jobs.py` applies
them to whole tables of a source folder. No other part of the library imports
this package.

  textblocks.py       whole texts as arrays: words, word hashes, shingles
  shared.py           written intermediate tables, hash bitmaps, connected components
  language.py         language identification (naive Bayes over character n-grams)
  quality.py          quality scores (factorisation machine)
  piece_counts.py     word-piece counts (longest-match automaton)
  credentials.py      credentials and who owns them
  contamination.py    benchmark passages inside documents
  packing.py          fixed-length training sequences (cutting stock)
  similar_sets.py     near copies by shingle overlap (heavy-light set join)
  repeated_text.py    repeated 50-byte strings
  mixing_model.py     language-model scores (logistic context mixing)
  vector_graph.py     near copies among embeddings (pruned proximity graph)
  exact_top_k.py      vectors with the highest inner products (tiled matrix products)
  collocations.py     phrases whose words belong together (dynamic itemset counting)
  transcripts.py      repair of damaged chat transcripts (Viterbi algorithm)
"""
