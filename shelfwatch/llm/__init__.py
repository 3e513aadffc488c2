"""Preparing crawled text for language-model training: filters, duplicates, tokens, packing and placement."""
