"""Text preparation for language model training: filtering, deduplication, mixing, tokenization and vector search.

Every operator takes DataFrames and returns a DataFrame. Unless documented otherwise, it preserves all input rows,
including duplicates, and passes other columns through. An output column replaces any input column of the same name.
"""
