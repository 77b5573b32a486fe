"""Extract a data dictionary from semi-structured documents."""
