"""Jobs that check and profile deliveries."""
