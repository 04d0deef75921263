"""Structured Streaming versions of the landing jobs: files arrive in a landing folder."""
