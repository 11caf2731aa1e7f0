"""Batched byte-level BPE: pre-tokenization, merging and vocabulary loading."""
