"""Readers: poll-file archives, the static schedule files, topic archives and post archives."""
