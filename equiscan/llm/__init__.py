"""Operators that prepare a text corpus for training language models.

Near-duplicate search over embeddings, fingerprints and lines, exact
duplicates, quality scoring, licence scans, tokenizing, packing, token files
and web archives.  Each module holds one operator; ``queries`` applies them to
a folder of tables.
"""
