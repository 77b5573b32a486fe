"""Outreach events, kept in sync with forms that organizers can edit."""
