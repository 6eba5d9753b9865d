"""Training data preparation for language models: extract, filter, deduplicate, mix, format and pack.

Most operators take a table of documents with an integer `doc_id` and a `text` column. Unless an operator
documents otherwise:

* Null text is treated as empty, and text is never truncated, regardless of length.
* Other columns are ignored, regardless of name. Operators that return input rows preserve them.
* A null id is a valid id and sorts last.
* Rows with the same id are distinguished by `text_hash`, a hash of their text.
* Empty input produces an empty result.

Nothing else in the library depends on this package.
"""
