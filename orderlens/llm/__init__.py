"""Preparation of text corpora for language-model training.

Every operator takes a table of documents (an id and a text, possibly null)
and returns a DataFrame; see the module of each for its method and its
defined results on nulls, empty texts and repeated rows.
"""
