"""Operators that turn a raw corpus into training data for language models.

=====================  ========================================================================
``near_duplicates``    near-duplicate text clustering using SetSketch registers
``similar_vectors``    near-duplicate embedding clustering using rotated binary codes
``toxicity``           k-nearest-neighbour scoring, with the labelled neighbours as evidence
``compression``        quality scoring by comparing compression under two dictionaries
``quality_rules``      quality scoring from rules whose accuracies are learned without labels
``language``           language identification using clustered n-gram centroids
``personal_data``      PII detection using patterns and a character-level tagger
``pieces``             SentencePiece tokenization with each token's source bytes
``packing``            fixed-capacity sequence packing using the sum-of-squares algorithm
``warc``               reading and writing web archives as a table of chunks
=====================  ========================================================================

``jobs`` applies each to a directory of tables. Operators that add columns overwrite input columns
with the same name and preserve the rest. Nothing else in the library depends on this package.
"""
