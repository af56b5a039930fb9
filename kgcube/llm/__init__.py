"""Preparing text corpora for language-model training: filtering, deduplication, tokens and packing.

Every operator takes a DataFrame of documents (``doc_id``, ``text``), pages or
vectors and returns a DataFrame.  ``kgcube.llm.jobs`` applies each one to a
folder of tables.
"""
