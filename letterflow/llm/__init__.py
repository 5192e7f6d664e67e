"""Operators that prepare text corpora for language-model training.

Every module holds one operator with a general interface (DataFrames in, DataFrames
or written files out); :mod:`letterflow.llm.jobs` applies them to the tables of a
folder (``documents``, ``pages``, ``benchmark``, ``labels``, ``conversations``).
"""
