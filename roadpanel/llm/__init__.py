"""Operators that turn a raw text corpus into training data for language models.

A documents table has an integer ``doc_id`` column and a ``text`` column. All operators follow
these rules; see each operator's docstring for its specific behaviour:

* Null text is treated as an empty string, and invalid UTF-8 is replaced with U+FFFD. Input text
  is never truncated.
* IDs may be null or duplicated. Each input row yields an output row unless the operator filters.
* Other columns pass through. Output columns overwrite input columns of the same name.
* Empty input produces empty output.
* Spans are zero-based, half-open ``(start, stop)`` intervals.

Nothing else in the library imports this package.
"""
