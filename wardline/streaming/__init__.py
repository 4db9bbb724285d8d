"""Vitals messages: decoding, encoding and the stream jobs built on them."""

__all__ = [
]
