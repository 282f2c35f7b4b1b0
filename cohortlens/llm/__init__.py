"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (or pages): URL rules, quality and toxicity
scores, near-duplicate groups, credential scans, removal of repeated passages, quality rules,
sequence packing, personal data and benchmark decontamination. :mod:`cohortlens.llm.queries` runs
each of them with production parameters over the tables of a folder.
"""
