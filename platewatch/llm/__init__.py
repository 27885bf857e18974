"""Training-data preparation: filters, deduplication, scans, archives and packing over text corpora.

Each module holds one operator on DataFrames and the job that applies it to the
tables of a folder.  Operators name their id and text columns as parameters.
"""
