"""Workflows that read from and write to storage: the build pipeline, patch merges and exports."""
