"""Readers and writers: raw tables, landed workbooks, Silver and Gold layers."""
