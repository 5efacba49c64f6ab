"""Multi-step batch jobs that write their results to storage.

Each job writes tables or files with fixed names to an output folder and never clears the folder itself.
Jobs are idempotent: a rerun, including after a failure, produces the same result as a single run.
"""
