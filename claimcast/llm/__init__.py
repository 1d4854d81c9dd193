"""Preparing text, web pages, chats and embeddings for language-model training."""
