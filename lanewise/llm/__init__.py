"""Operators that turn a corpus into training data for a language model; see README.md in this folder."""
