"""DataFrame-to-DataFrame operators; none reads the clock or collects rows."""
