"""Reports on the wearers in a study."""
