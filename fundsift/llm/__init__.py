"""Text corpus preprocessing for language model training.

Operators read ``doc_id`` and ``text`` from a documents table. Unless documented otherwise, null
text is treated as an empty string, each input row gets its own result even if its ``doc_id`` is
null or duplicated, empty input produces empty output, and extra columns have no effect regardless
of their names. Nothing else in the library depends on this package.
"""
