"""Models for imputing missing contact data and supporting call planning."""
