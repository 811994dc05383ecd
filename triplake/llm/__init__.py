"""Operators that turn a table of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Other columns are never read, so their names can't clash.

Operators that process each text independently are column functions and return a value for every row. Operators that
compare or order documents need a unique key, so they read their input through ``documents.deduplicate_documents``,
which drops rows with a null id and keeps one row per id.
"""
