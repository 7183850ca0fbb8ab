"""Learning from the aligned motion data: window features and exercise recognition."""
