"""Prepare text, chat logs and embeddings as training data for language models.

=====================  ==========================================================================
``quality``            Train a document quality classifier on trusted examples and unlabelled text
``language``           Detect a text's language with character-level language models
``jaccard``            Join documents on shared word n-grams and drop near duplicates
``repeats``            Remove repeated passages
``passages``           Find word sequences shared between documents
``neighbour_descent``  Cluster near-duplicate embeddings
``prefix_forest``      Run maximum inner product search over embeddings
``pii``                Detect and redact PII, including obfuscated forms
``chats``              Deduplicate logged conversation snapshots and render the remaining ones
``mixing``             Interleave sources by target weight within a word budget
``bpe``                Encode and decode with a byte-pair encoding (BPE) tokenizer
``queries``            Named queries that apply these operators to the tables in a folder
=====================  ==========================================================================

Operators read only the columns listed in their docstrings. Columns added by an operator overwrite input columns
of the same name. Empty input produces empty output with the usual schema.
"""
