"""Operators that prepare text corpora for language-model training: shards,
secret scans, fingerprints, source mixing, quality and toxicity models,
tokenisation, token files and near-duplicate joins.
"""
