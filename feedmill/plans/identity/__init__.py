"""Identity resolution jobs that link related consumer keys."""
