"""Operators that prepare a corpus of documents for training language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless its own
docstring says otherwise:

- null text is treated as an empty string, and texts are never truncated;
- character-level operations treat invalid UTF-8 bytes as U+FFFD;
- each input row gets its own result, even if it is a duplicate or its ``doc_id`` is null;
- empty input produces an empty result with the usual schema;
- extra columns, whatever their names or values, are ignored by reports and preserved by filters.
"""
