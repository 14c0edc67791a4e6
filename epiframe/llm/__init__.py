"""Jobs that prepare text corpora and embeddings for training language models.

Every operator takes DataFrames, keeps its work on the executors and reads
whole texts. Texts reach Python in Arrow batches; `arrays` turns a batch into
numpy arrays of word hashes, which most operators share.
"""
