"""Operators that prepare a text corpus for training a language model.

All operators follow these conventions; individual docstrings cover additional edge cases:

- Texts are processed in full, and null text is treated as an empty string.
- Empty input produces an empty result with the usual schema.
- An output column overwrites any input column with the same name. Other input columns never
  interfere with an operator, regardless of their names.
- Intermediate results are materialized under `spark.checkpoint.dir` to survive executor loss.
"""
