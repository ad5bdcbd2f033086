"""Streaming byte-pair encoding (BPE) and decoding for tokenizers with an end-of-word suffix."""
