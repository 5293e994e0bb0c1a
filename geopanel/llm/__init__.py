"""Operators for preparing text corpora: each module holds one operator and its table job."""
