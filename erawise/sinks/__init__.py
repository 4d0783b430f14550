"""Text sinks: plain line files, labelled reports, per-window sharded folders."""
