"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; the jobs in
:mod:`aqiflow.llm.jobs` apply them to whole tables of a data folder.
"""
