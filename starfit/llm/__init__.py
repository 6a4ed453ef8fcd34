"""Prepare a text corpus for language model training: filtering, deduplication, mixing, packing and sharding.

Operators take a DataFrame of documents with an integer `doc_id` column and a `text` column; some also read `source`
or a stratification column. Other columns are ignored or passed through regardless of their names, and a column added
by an operator overwrites any input column with the same name. Words are delimited by ASCII whitespace.
"""
