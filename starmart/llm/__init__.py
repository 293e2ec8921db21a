"""Preparing text and vectors for language-model training, at the scale of a whole crawl.

Each module holds one operator; ``queries`` binds the operators to source tables. Nothing
else in the library depends on this package.
"""
