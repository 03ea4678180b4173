"""Models trained on clicks and text.

Models that grow with the vocabulary or the catalogue are stored as tables and applied with joins.
"""
