"""End-to-end jobs: build a training set, fit and evaluate models, screen libraries."""
