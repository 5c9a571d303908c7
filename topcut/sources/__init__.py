"""Read source tables, publish outputs and store intermediate results."""
