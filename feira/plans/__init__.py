"""Jobs that load the warehouse: the daily run, the quality-gated build, single-mart builds and incremental refreshes."""
