"""Jobs that track consumer changes across deliveries."""
