"""Streaming jobs that update results incrementally and can recover from an interruption at any point."""
