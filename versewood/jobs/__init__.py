"""End-to-end batch jobs that read from and write to storage. All are safe to interrupt and rerun.

Reports are logged to the ``versewood`` logger at INFO level and also returned to the caller.
"""
