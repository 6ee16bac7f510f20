"""Preparing text for language models: filters, duplicate removal, search, mixing and token output.

Each module holds one operator with its own interface over any table of texts;
``jobs`` applies them to the tables of a folder. Nothing else in the library
imports this subpackage.
"""
