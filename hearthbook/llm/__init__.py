"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

A documents DataFrame has an integer `doc_id` and a `text` column. Unless its docstring says otherwise, every operator

- processes the full text, and treats null text as an empty string;
- returns one row per input row, including duplicates, and no rows for an empty input;
- passes other columns through unchanged, except that output columns overwrite existing columns of the same name.

Intermediate tables are written under `spark.checkpoint.dir`, so losing an executor only reruns its in-flight tasks.
"""
