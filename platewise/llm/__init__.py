"""Corpus preparation for language-model training: filtering, scrubbing, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. They read only the columns
they need, so additional columns may have any name. Null text is treated as empty.
"""
