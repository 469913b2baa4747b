"""Streaming jobs that maintain live tables from the streaming export.

Events can arrive days late and must still be counted, so no job sets a watermark. Each job produces the same final
table regardless of row order, batch boundaries or restarts.
"""
