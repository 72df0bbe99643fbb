"""Readers and writers: tables, topics, the alert log and the model store."""
