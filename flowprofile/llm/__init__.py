"""Text corpus preprocessing for language-model training.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. They read no other
columns unless documented, and operators that return documents pass extra columns through.
``jobs`` applies them to a directory of tables. Nothing else in the library depends on this package.
"""
