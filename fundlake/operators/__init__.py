"""DataFrame-to-DataFrame operators of the catalog, NAV, metric and rank stages."""
