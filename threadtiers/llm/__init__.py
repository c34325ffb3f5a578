"""Text preprocessing for language model training: cleaning, deduplication and packing.

Unless documented otherwise, operators take documents with an integer ``doc_id`` and a ``text``.
Null text is treated as empty. Rows that match on both columns count as one document: every copy is
returned, with the same result. A null id is treated as a regular id. Operators that pass through
other input columns overwrite any that share a name with an output column.
"""
