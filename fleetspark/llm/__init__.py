"""Text and embedding preprocessing for language model training.

Covers filtering (``toxicity``, ``quality``, ``licenses``, ``pii``), near-duplicate removal
(``simhash``, ``embedding_dedup``), search (``top_k``), and tokenization and output layout
(``chunk_reuse``, ``packing``, ``sharding``). ``queries`` applies each step to a corpus on disk.
The rest of the library does not depend on this package.
"""
