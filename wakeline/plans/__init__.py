"""Composed jobs: the clean, its variants, repair, merging and reports."""
