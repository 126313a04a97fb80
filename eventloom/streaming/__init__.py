"""Micro-batch writers and the stream runner."""
