"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames:

- ``exact_duplicates``: equal texts, found by sorting the contents
- ``near_duplicates``: texts whose SimHash fingerprints differ in a few bits
- ``minhash_duplicates``: texts that share most of their word shingles
- ``byte_bpe``: byte-level BPE token ids, and back
- ``token_files``: token ids in Huffman-coded block files
- ``page_text``: the main text of web pages
- ``toxicity``: a toxicity score from two character models
- ``secret_scan``: credentials in texts, each distinct text scanned once
- ``chat_windows``: training windows with loss masks from conversations
- ``packing``: documents packed into sequences of a fixed capacity
- ``merkle_manifest``: digests that prove that a dataset's rows are unchanged
- ``phrase_mining``: phrases that occur more often than their parts suggest
- ``top_k_search``: exact top-k inner products

``jobs`` applies them to the tables of a corpus.
"""
