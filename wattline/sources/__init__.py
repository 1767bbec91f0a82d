"""Readers: the landing tables, the file manifest, raw CSV texts and spreadsheet workbooks."""
