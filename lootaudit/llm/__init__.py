"""Preparation of text, chat and vector corpora for training language models."""
