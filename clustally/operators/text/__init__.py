"""Text operators. Inputs need a ``text`` column, plus ``doc_id`` for per-document results."""
