"""Text preprocessing for language model training: cleaning, deduplication, mixing and packing.

Nothing else in the library imports this package. Its operators take a DataFrame of either
*documents* (an integer ``doc_id`` and a ``text`` column) or web *pages*.
"""
