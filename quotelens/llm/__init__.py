"""Training-data operators over text corpora: cleaning, deduplication, screening, packing and
archives.

Each module holds one operator with a general DataFrame interface and the job that applies it
to the ``documents`` or ``pages`` table of a table folder.
"""
