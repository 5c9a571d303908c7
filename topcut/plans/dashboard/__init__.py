"""The quadrant report, its bubble chart and the job that publishes them."""
