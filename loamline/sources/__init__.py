"""Readers for input tables, workbook files, databases and hand-edited sample lists."""
