"""Preparation of text corpora for language-model training.

Each module holds one operator that works on DataFrames:

* ``repetition``    – quality rules on repeated words, lines and n-grams.
* ``near_dedup``    – groups of near-duplicate documents.
* ``contamination`` – passages of benchmark items inside documents.
* ``secrets``       – credentials in texts, found through a trigram index.
* ``bpe``           – byte-pair encoding and decoding.
* ``sharding``      – shards balanced in bytes, tokens and rows.
* ``pseudonyms``    – format-preserving pseudonyms for personal numbers and dates.
* ``perplexity``    – n-gram language model and per-language quality thresholds.
* ``chat``          – conversations rendered to training text with a loss mask.
* ``hosts``         – URL verdicts from rules and host reputation.
* ``lexical_search`` – the best documents for each query item, exactly, by ball trees.
* ``bloom_model``   – language-model scores from a filter of quantised counts.
* ``whitening``     – embeddings projected on components of unit variance.

``queries`` binds them to a folder of tables.
"""
