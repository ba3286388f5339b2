"""Operators that turn a document corpus into training data for language models.

Operators take DataFrames with `doc_id` and `text` columns. Unless documented otherwise, null text is treated as
empty, text is never truncated, empty input produces empty output, and output columns overwrite input columns with
the same name. The rest of the library does not depend on this package.
"""
