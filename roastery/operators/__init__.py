"""DataFrame → DataFrame operators: warehouse models, marts and analyses."""
