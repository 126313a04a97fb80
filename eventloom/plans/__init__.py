"""Batch loads and reports built from the operators."""
