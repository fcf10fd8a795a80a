"""Preparing text corpora for training language models.

Operators over a table of documents (an id and a text) or of conversation
events: filtering by learned quality, exact and near deduplication, removal
of repeated passages and of benchmark text, secret and licence scans,
tokenising, chat formatting and sharding.  Each operator is a function from
DataFrame to DataFrame; ``queries`` applies them to whole tables.
"""
