"""MLlib models trained on mart data, saved for later scoring and evaluated on held-out rows."""
