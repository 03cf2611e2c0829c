"""Operations that prepare text corpora and embeddings for training language models.

Each module holds one operation with a general DataFrame interface;
:mod:`fundlake.llm.corpus_jobs` applies them to a corpus folder.
"""
