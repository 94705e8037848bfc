"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator; ``jobs`` applies them to the stored tables.
Nothing outside this subpackage imports it.
"""
