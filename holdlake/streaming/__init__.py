"""Streaming jobs that process files as they arrive.

Holds arrive up to a year late and checkouts weeks late. All late data must be counted, so no
stream uses a watermark. Each stream can restart at any point without losing or duplicating rows.
"""
