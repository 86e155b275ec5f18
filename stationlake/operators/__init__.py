"""DataFrame-to-DataFrame operators: staging, marts, checks and reports."""
