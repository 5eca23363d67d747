"""Structured Streaming jobs that keep warehouse tables current as rows arrive."""
