"""The all-time species ranking and the leaderboards that share its scoring."""
