"""Preparation of text corpora for language-model training, as Spark jobs.

Every module holds one operator, ``DataFrame -> DataFrame``; ``queries`` applies them to stored
tables. The models and indexes are built from the data; only tokenizer files come from outside.
"""
