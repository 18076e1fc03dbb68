"""Models that score or embed contexts, along with their feature extractors and trainers."""
