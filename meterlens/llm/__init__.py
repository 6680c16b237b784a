"""Preparation of text corpora for language model training, as Spark jobs.

* ``near_duplicates``: documents sharing most of their word shingles
* ``line_dedup``: repeated and nearly repeated lines
* ``decontamination``: benchmark passages inside documents
* ``vector_duplicates``: embeddings pointing the same way
* ``exact_search``: vectors with the greatest inner products
* ``manifest``: a Merkle tree over a dataset, with a proof for each document
* ``conversation_repair``: turns brought back to the order of user and assistant
* ``language_id``: language of a text from character models
* ``licenses``: license notices inside documents
* ``bpe``, ``piece_counts``, ``token_blocks``: token ids, token counts, compressed token files
* ``chat``: conversations as one formatted text with a loss mask
* ``queries``: the jobs over a folder of tables
"""
