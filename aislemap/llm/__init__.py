"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. When other
columns are passed through, output columns overwrite input columns of the same name.
"""
