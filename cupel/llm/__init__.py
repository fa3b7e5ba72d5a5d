"""Operators that prepare text corpora for training language models.

They take documents as a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- null text is treated as empty, and long texts are never truncated;
- every row is a document, even if its ``doc_id`` is null or duplicated, so duplicate rows produce duplicate results;
- empty input produces an empty result with the usual schema;
- extra columns are ignored by reports and passed through by operators that return documents, where a column added by
  the operator overwrites an existing column of the same name.
"""
