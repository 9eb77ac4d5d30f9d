"""Text corpus preprocessing for language model training.

The operators take *documents*: a DataFrame with an integer ``doc_id``, a ``text`` column and any other columns. Unless
documented otherwise, null text is treated as empty, duplicate rows and rows with a null id get no special handling,
empty input produces empty output, and an output column overwrites an input column of the same name.
"""
