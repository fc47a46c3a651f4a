"""Operators that prepare text corpora and conversations for language-model training.

Every operator takes a DataFrame and returns a DataFrame. Operators that work
text by text keep one output row per input row, so null or repeated keys are
never merged, and a result column replaces an input column of the same name.
``queries`` holds the ready-made reports over a folder of tables.
"""
