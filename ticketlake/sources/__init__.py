"""Where pages and stored tables come from, and where landed pages go."""
