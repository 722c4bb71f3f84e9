"""Operators that prepare text for language model training.

Documents are rows with ``doc_id`` (an integer) and ``text``. Unless an operator documents otherwise:

- each input row produces one output row, and empty input produces empty output;
- null text is treated as empty;
- null or duplicate ``doc_id`` values are allowed, and each row is evaluated on its own text;
- other columns pass through, and an output column replaces an input column of the same name.
"""
