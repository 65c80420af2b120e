"""Find the users with the highest vocabulary overlap."""
