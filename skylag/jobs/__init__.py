"""End-to-end batch jobs that read inputs and persist outputs. All are safe to rerun after a failure."""
