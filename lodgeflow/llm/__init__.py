"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

* Null text is treated as empty, and texts are never truncated.
* Every input row produces its own result, including duplicate rows and rows with a null id.
* Empty input produces an empty result with the usual schema.
* Extra columns are ignored regardless of name. Operators that return filtered or redacted
  documents pass those columns through unchanged.

The rest of the library does not depend on this package.
"""
