"""Reports on the audience, the catalogue and model quality."""
