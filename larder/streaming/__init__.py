"""Structured Streaming jobs that keep warehouse tables up to date.

Each job returns a `DataStreamWriter`: set a trigger and start it, or pass it to `run_available_now`.
No job uses a watermark, because late records must never be dropped.
"""
