"""Text corpus preparation for language model training: filtering, deduplication, privacy and tokenisation.

Operators take a DataFrame with a ``text`` column. Those that compare rows also require an integer ``doc_id``.
Nothing else in Tillhouse depends on this package.
"""
