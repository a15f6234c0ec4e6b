"""Operators for preparing text corpora: extraction, filtering, duplicate
removal, decontamination, mixing, token counting, scoring and archiving."""
