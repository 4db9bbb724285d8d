"""Table models, reports and the named jobs that run them."""
