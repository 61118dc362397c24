"""Operators that turn raw text tables into language-model training data:
quality scoring and rules, line and near-duplicate removal, source mixing,
packing, token files, web archives, tool-call linking and exact search."""
