"""Operators that prepare training text for language models.

Each module holds one operator on plain DataFrames; ``jobs`` applies them to
the ``documents``, ``conversations``, ``embeddings``, ``pages`` and ``labels``
tables of a folder.  Nothing outside this package imports it.

* ``quality``         - quality scores from a sparse ensemble of rules
* ``chat``            - dialogues rendered once per participant
* ``mixing``          - sources mixed to target weights in fixed-length blocks
* ``byte_bpe``        - byte-level BPE encoding and decoding
* ``secret_scan``     - credentials by pattern and by randomness tests
* ``line_dedup``      - lines repeated across documents, as keep bitmaps
* ``perplexity``      - n-gram perplexity bands and text rules
* ``vector_search``   - exact top-k inner products
* ``page_text``       - main text of web pages
* ``near_duplicates`` - groups of near-duplicate documents
* ``periodic_runs``   - stretches of text that repeat the same words
* ``spelling``        - words grouped under their most common spelling
* ``url_filter``      - web addresses judged by rules and host reputation
"""
