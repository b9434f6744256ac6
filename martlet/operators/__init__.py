"""DataFrame operators: checks, reshaping, ordered operations and approximations."""
