"""Jobs that publish subject tables as delimited snapshots."""
