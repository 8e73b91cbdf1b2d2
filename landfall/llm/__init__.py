"""Operators that prepare web-scale text for language-model training.

Import the operator modules directly, for example ``from landfall.llm.lines import line_keep_bitmaps``.
``landfall.llm.jobs`` runs each operator over a folder of tables.
"""
