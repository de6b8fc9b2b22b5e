"""Operators that clean, deduplicate, filter, mix and tokenise text for model training.

Each module holds one operator with its own parameters; ``queries`` applies them
to whole tables. Nothing outside this subpackage depends on it.
"""
