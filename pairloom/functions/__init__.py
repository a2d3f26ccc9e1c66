"""Column-level helpers used by the operators."""

from pairloom.functions import conv, jsonconv, text

__all__ = ["conv", "jsonconv", "text"]
