"""Preparing text corpora, web pages, chats and vectors for training language models."""
