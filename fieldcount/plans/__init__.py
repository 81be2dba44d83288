"""End-to-end jobs: each reads the raw exports from a folder, composes operators
into one Spark plan and returns a DataFrame (writing tables where the job's
purpose is to persist them)."""
