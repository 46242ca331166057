"""Corpus preprocessing for language model training: filtering, cleaning, counting and packing.

The operators take a DataFrame with ``doc_id`` (an integer) and ``text``. Row-wise operators return
the input with added columns, overwriting any existing columns of the same name. The others return
a new DataFrame keyed by ``doc_id`` and ignore extra input columns.

Nothing else in the library depends on this subpackage.
"""
