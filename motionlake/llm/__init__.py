"""Text and embedding operators for preparing language-model training data.

Each module holds one operator with a general DataFrame interface and a job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table:

* ``lm_score``       log probabilities by hashed-context bit predictors
* ``word_bpe``       BPE encoding and decoding by dynamic programming over prefixes
* ``secrets``        credential scan with compression-based novelty
* ``quotes``         reply-ordered conversations without quoted text
* ``topk``           exact top-k inner-product search with a uniform threshold
* ``packing``        best-fit packing of token sequences
* ``quality``        quality classifier trained from weak labellers
* ``vector_dedup``   near-duplicate embeddings by neighbour-graph descent
* ``text_dedup``     near-duplicate documents by odd sketches
* ``token_store``    token ids in entropy-coded, checksummed blocks
* ``toxicity``       toxicity by a weighted grammar over clauses
* ``token_alignment``  tokens of two vocabularies aligned by the bytes they share
* ``filter_audit``   what each text filter removes, alone and in any order
"""
