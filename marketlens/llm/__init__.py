"""Preparing text corpora for language-model training: extraction, cleaning, deduplication, scans and packing.

Every operator takes DataFrames and column names and returns a DataFrame;
the functions over ``(spark, folder)`` in each module apply it to the
tables of a data folder.
"""
