"""Parsers of landed feed tables into typed rows, plus the rejects (quarantine) table."""
