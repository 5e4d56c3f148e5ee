"""Readers and writers: ERP extracts, visit workbooks, dimensions and snapshots."""
