"""Generic distributed operators with no tournament-specific logic."""
