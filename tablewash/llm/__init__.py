"""Text corpus preprocessing for LLM training: filtering, deduplication, redaction, tokenisation and packing.

Document operators read the columns ``doc_id`` and ``text`` and ignore all others, regardless of name.
Nothing else in the library depends on this subpackage.
"""
