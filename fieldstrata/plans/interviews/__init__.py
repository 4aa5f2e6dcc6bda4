"""Analysis of interviews recorded per tree node."""
