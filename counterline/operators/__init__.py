"""DataFrame operators: reports, listings, inventory, table changes, checkout and images."""
