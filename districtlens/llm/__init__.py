"""Preparing a text corpus for language-model training: search, filtering, deduplication, mixing, packing, storage.

Each module holds one operator with its own general interface, and one
function of ``(spark, folder)`` that applies it to a whole input table.
Nothing else in the library imports this subpackage.
"""
