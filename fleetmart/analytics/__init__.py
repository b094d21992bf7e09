"""Reports on the star schema, implemented as DataFrame transformations."""
