"""Jobs that suppress or de-identify consumers in published data."""
