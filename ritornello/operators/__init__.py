"""DataFrame transformations. They never read the system clock: the cutoff date is always passed as an argument."""
