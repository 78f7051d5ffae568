"""Command-line interface.

``arguments`` defines the parser, ``options`` opens the inputs, ``jobs`` registers the jobs and ``commands`` runs them.
"""
