"""DataFrame-to-DataFrame operators of the reconciliation workflows."""
