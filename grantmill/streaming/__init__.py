"""Streaming jobs that incrementally update tables and counts as feed records arrive.

Records may arrive out of order and arbitrarily late, so the jobs set no watermark and resolve
conflicts by ``line_no``. Each job stores its output and checkpoint under one root directory, and
resumes from that checkpoint when restarted with the same root.
"""
