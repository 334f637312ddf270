"""Jobs that prepare text and vectors for training language models.

Every module holds one operator that works on any DataFrame, and the job that applies it to
the tables `documents`, `labels` or `embeddings` of a tables folder.
"""
