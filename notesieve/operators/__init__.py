"""DataFrame-to-DataFrame transformations.

Operators that take ``notes`` require ``doc_id`` and ``text`` columns. They lower-case the text and
deduplicate rows internally. Wherever possible, they deduplicate the small set of matches rather than
the input, to avoid shuffling the text of the whole corpus.
"""
