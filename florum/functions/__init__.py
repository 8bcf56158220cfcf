"""Column expressions shared by the jobs; all run inside the JVM (no Python UDFs)."""

from florum.functions.arrays import argmax_index, array_at, softmax
from florum.functions.hashing import key_hash, split_assignment
from florum.functions.text import label_key, strip_blanks

__all__ = ["argmax_index", "array_at", "softmax", "key_hash", "split_assignment",
           "label_key", "strip_blanks"]
