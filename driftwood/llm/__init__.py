"""Operators for preparing language-model training text at corpus scale.

Every operator takes a DataFrame with a document id and a text column,
works on whole texts, and returns a DataFrame. Nothing proportional to the
corpus is gathered on the driver or in one task.
"""
