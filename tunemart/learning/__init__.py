"""Models trained on the activity log."""
