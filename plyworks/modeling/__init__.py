"""Training, scoring and explaining game outcome models."""
