"""DataFrame -> DataFrame transformations: staging, star builds, keys, joins and reports."""
