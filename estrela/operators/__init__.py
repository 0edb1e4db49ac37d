"""DataFrame-level operators shared by the models and reports."""
