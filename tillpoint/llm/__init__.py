"""Preparing a text corpus for model training: archives, extraction, rules,
classifiers, duplicate search, tokens and packing, each as Spark jobs."""
