"""Readers and writers for tables, folders of files, workbooks, HTML, event logs, databases and job outputs."""
