"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames: fingerprints
(:mod:`order_minhash`), chat formatting (:mod:`chat`), language identification
(:mod:`language_id`), near-duplicate groups (:mod:`near_duplicates`), sequence
packing (:mod:`packing`), quality rules (:mod:`quality`), source mixing
(:mod:`mixing`), license notices (:mod:`licenses`), language-model scores
(:mod:`scoring`) and line dedup (:mod:`line_dedup`). :mod:`jobs` applies them
to the tables of a corpus folder.
"""
