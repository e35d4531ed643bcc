"""Models trained on data pooled across all roads."""
