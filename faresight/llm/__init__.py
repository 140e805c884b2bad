"""Preparation of text corpora for language-model training, each step a distributed Spark job."""
