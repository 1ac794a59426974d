"""Composed jobs: the record chain, the warehouse build, incremental and resumable loads."""
