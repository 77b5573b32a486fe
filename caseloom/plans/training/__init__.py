"""Training sign-ups: rosters, confirmations and follow-up messages."""
