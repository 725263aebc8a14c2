"""Distributed operators that handle data skew."""
