"""Preparation of text corpora for training language models.

Every operator takes DataFrames and returns DataFrames. Work on single texts
runs in Arrow batches inside Spark tasks; everything that compares texts with
each other is a Spark join, aggregation or sort.
"""
