"""The classifier and its two storage formats: an MLlib model directory or a pair of tables."""
