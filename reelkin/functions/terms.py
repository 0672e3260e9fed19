"""Tokenization and term weighting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokenize_words(text_col: str) -> Column:
    """Lowercase the text and tokenize it into maximal runs of Unicode letters."""
    return F.regexp_extract_all(F.lower(text_col), F.lit(r"\p{L}+"), 0)


def smoothed_idf(doc_count: Column | int, doc_freq: Column | int) -> Column:
    """Compute ``ln((doc_count + 1) / (doc_freq + 1))``, which is 0 for a term in every document."""
    return F.log((F.lit(doc_count) + 1.0) / (F.lit(doc_freq) + 1.0))
