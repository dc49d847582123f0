"""Jobs that sync the store with the service."""
