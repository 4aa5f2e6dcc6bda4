"""Tree evaluation against ground-truth segments."""
