"""Market data models and the jobs that build, refresh and reconcile them."""
