"""Readers for landed tables, text lines and the purchase topic."""
