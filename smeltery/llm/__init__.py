"""Operators that turn a corpus of documents into training data for language models.

All operators follow these conventions, and each module documents any additional ones:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- Empty input produces empty output.
- Extra input columns do not affect an operator, regardless of their names. When they are passed
  through, an added column replaces any input column with the same name.
- Intermediate results are materialized to shared storage to tolerate executor loss at any time.
"""
