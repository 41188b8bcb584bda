"""Structured Streaming jobs: the worker, the client's producer and consumers, and live monitors."""
