"""Operators that prepare web text, pages and chat logs for language-model training."""
