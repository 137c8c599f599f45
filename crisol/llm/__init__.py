"""Prepare text corpora for training: deduplication, filtering, tokenization and archiving.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless documented otherwise,
operators handle edge cases as follows:

* Null text is treated as an empty string, and an empty table produces an empty result.
* Texts are processed whole. Task memory scales with the longest text, not the partition size.
* Each input row produces one output row, including duplicate rows and rows with a null id.
* Operators that add columns overwrite those with the same name and pass all others through.
  Other operators read only the columns that they name.

Nothing else in the library imports this package.
"""
