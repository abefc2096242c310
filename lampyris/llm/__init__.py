"""Operators that clean, deduplicate and mix a text corpus for language-model training.

Every operator takes and returns DataFrames, works on whole texts and treats a
null text as an empty one.  Rows without an id pass through unchanged and are
never matched with other rows.
"""
