"""The daily report of student and employee cases per school."""
