"""Operators: lazy DataFrame functions for validation, curation and every report."""
