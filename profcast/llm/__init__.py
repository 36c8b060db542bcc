"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames and states in its docstring what null, empty
and repeated rows give.  ``queries`` applies the operators to the stored tables, and
``corpus_pipeline`` at the top of the repository chains five of them.
"""
