"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or pages) and the
query that applies it to a folder of tables:

* ``exact_dedup``: equal texts, through a hash index on shared storage
* ``simhash``: near copies by fingerprint distance
* ``paragraphs``: near-copied paragraphs across documents
* ``repeats``: long byte strings that occur more than once
* ``decontamination``: benchmark passages inside documents
* ``token_counts``: lengths in tokens of a given tokenizer
* ``url_filter``: which page addresses to keep
* ``toxicity``: toxic documents, by weak supervision
* ``mixing``: a training mix with target weights per kind of text
* ``sharding``: balanced shards through fixed virtual slots

Rows are never dropped silently: a null text counts as an empty one, a null id
is an id like any other, and columns an operator does not need are ignored.
"""
