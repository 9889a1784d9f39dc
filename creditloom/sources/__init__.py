"""Readers for the bank's tables and files, and writers for exports, reports and keyed tables."""
