"""Monthly report on exposed contacts and their uptake of at-home testing."""
