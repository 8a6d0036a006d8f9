"""Preparation of text corpora for language-model training, as Spark jobs.

Each module is one operator over DataFrames with its own general interface;
``queries`` holds the (spark, data_dir) entry points over a folder of Parquet
tables.
"""
