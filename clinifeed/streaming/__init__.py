"""Structured Streaming jobs that update warehouse tables exactly once, even across restarts.

No job sets a watermark, because consultations can arrive years late and must still be processed.
"""
