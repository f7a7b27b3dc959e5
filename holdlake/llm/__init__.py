"""Prepare a text corpus for training a language model: convert, filter, deduplicate, mix, shard.

Operators take and return DataFrames and expect fixed input column names (``doc_id``, ``text``,
``lang``, ``source``, ``url``, ``vec_id``, ``embedding``). Operators that add columns overwrite
existing columns of the same name and pass all others through, regardless of their names.

Nothing else in the library imports this package.
"""
