"""Finding and redacting personal data by candidate gradient boosting.

`candidates` proposes spans and describes them, `boosting` fits the trees that judge them, `examples` makes the
default training texts, and `detection` puts these together. Applying a detector takes built-in functions only.
"""
