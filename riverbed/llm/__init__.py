"""Preparation of text corpora for language-model training.

Operators take and return DataFrames; each module documents what nulls, empty
texts, ties and repeated rows give:

* ``language``      character language models: which language a text is in
* ``toxicity``      a sparse linear classifier over hashed word n-grams
* ``exact_dedup``   one row kept of each group of equal texts
* ``simhash``       near copies by the distance of 64-bit fingerprints
* ``packing``       token sequences of fixed size with little padding
* ``byte_pairs``    byte-pair encoding and decoding in numpy
* ``token_files``   Huffman-coded token files with block-wise random access
* ``archives``      web archives that store equal payloads once
* ``chat``          chat transcripts with typed content parts and a loss mask
* ``neighbours``    exact top-k inner products from an impact-ordered index
* ``hard_negatives``   rows of other labels that score well below an anchor's positives
* ``importance``       documents drawn to resemble a target collection
* ``sentence_pieces``  SentencePiece encoding and decoding in numpy
"""
