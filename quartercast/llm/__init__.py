"""Text preprocessing for language model training: filtering, deduplication, scoring, formatting and tokenization.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Reporting operators read only
those two columns. Operators that filter or rewrite documents preserve all input columns, regardless of name.
Unless documented otherwise, words are delimited by ASCII whitespace.
"""
