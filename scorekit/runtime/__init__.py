"""Cluster runtime utilities: shared files, checkpoints, concurrent actions and Arrow batch processing."""
