"""Readers and writers of the trip and transaction datasets."""
