"""Streaming and batch jobs that run the lesson reports end to end."""
