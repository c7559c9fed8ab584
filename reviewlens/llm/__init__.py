"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator (DataFrame in, DataFrame out) and the job that
applies it to the stored ``documents`` table.
"""
