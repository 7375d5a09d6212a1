"""DataFrame-to-DataFrame operators of the screening pipeline."""
