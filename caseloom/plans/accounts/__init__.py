"""Workflow that builds a validated user registry from account request forms."""
