"""Text corpus preparation for language model training: identification, cleaning, deduplication, scoring and mixing.

Operators take a DataFrame of documents with `doc_id` and `text` columns. They read no other columns unless
documented, and extra columns may have any name. Nothing else in terrafold depends on this package.
"""
