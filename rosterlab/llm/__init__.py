"""Prepare text corpora for language-model training: filter, deduplicate, tokenize and pack.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Null text is
treated as empty. Columns added by an operator overwrite input columns of the same name, and extra
input columns do not affect its behavior. `queries` applies each operator to the tables in a data
directory.
"""
