"""Models trained on golden records and labels from data stewards."""
