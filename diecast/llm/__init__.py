"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame
that keeps only the key and what was computed, so extra columns of the
input, whatever their names, never get in the way. ``diecast.llm.jobs`` has
every operator as ``job(spark, tables_dir)`` with production parameters.

=================  ==========================================================
``sharding``       shard numbers by jump consistent hashing
``quality``        quality scores from word vectors and a small network
``simhash``        near-duplicate texts by fingerprint distance
``pieces``         subword encoding and decoding, exact to the model file
``chat``           chat logs folded into messages and rendered for training
``lattice``        near-duplicate embeddings by lattice hashing
``topk``           exact nearest neighbours by inner product
``mixing``         a training mixture with target weights per source
``toxicity``       toxicity scores from a learned, misspelling-proof lexicon
``credentials``    credentials in texts, found by rules and redacted
``collocations``   phrases that occur more often than chance
``audit``          what each corpus filter removes, in every order
``fingerprints``   document fingerprints and the likeness of edited texts
=================  ==========================================================
"""
