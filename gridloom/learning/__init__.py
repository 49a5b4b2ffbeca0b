"""Machine learning models trained on matrix rows, observed cells or graph edges."""
