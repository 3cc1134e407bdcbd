"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Documents have `doc_id` and `text` columns. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- rows with a null or duplicate id, and fully duplicate rows, each get their own result;
- an empty input produces an empty result with the usual schema;
- extra columns do not affect processing. If passed through, any that share an output column's name are overwritten.
"""
