"""DataFrame -> DataFrame operators; each one works on every ticker at once."""
