"""Multi-table pipelines: the model build, the end-to-end run and the incremental refresh."""
