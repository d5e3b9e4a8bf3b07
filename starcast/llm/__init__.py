"""Text corpus preprocessing for language model training.

Operators take DataFrames with `doc_id` and `text` columns. Reporting operators ignore any other
columns, while operators that filter or rewrite documents pass them through.
"""
