"""Operators that turn raw crawled text into training data for language models."""
