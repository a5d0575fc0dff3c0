"""Text corpus preprocessing for language model training.

The operators take DataFrames with the column names defined in ``tables`` and return narrow results
that include the row id. They select only the columns they need, so extra input columns never cause
name collisions. Nothing else in the library imports this package.
"""
