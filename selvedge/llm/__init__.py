"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, and follow these conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- Every row is treated as a document, including duplicate rows and rows with a null ID.
- Operators that add columns overwrite existing columns of the same name and preserve all others.
- Intermediate results are written under ``spark.checkpoint.dir``, so jobs tolerate executor loss.

Nothing else in the library depends on this package.
"""

from selvedge.session import pickle_module_by_value

pickle_module_by_value(__name__)
