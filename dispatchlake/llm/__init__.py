"""Operators that turn raw text and embeddings into language-model training data."""
