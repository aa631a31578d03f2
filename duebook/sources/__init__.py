"""Readers with declared schemas, the spreadsheet decoder, and stored outputs."""
